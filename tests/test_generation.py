import math
import uuid
from collections import Counter
from datetime import datetime

from clickledger import schemas
from clickledger.defaults import WRITE_TIME
from clickledger.plans.generation import generate_events, generate_tracking
from clickledger.sources.location import read_tables
from tests.builders import make_df, make_time_uuid
from tests.comparison import collect_sorted_rows


def test_column_distributions_match_sampling_weights(spark, awkward_dir):
    jobs, publishers = read_tables(spark, awkward_dir, "job", "master_publisher")
    events = generate_tracking(spark, awkward_dir, events_per_job=2_000).toArrow()
    job_columns = jobs.toArrow().to_pydict()
    pools = {
        "job_id": job_columns["id"],
        "campaign_id": job_columns["campaign_id"],
        "group_id": [group for group in job_columns["group_id"] if group is not None],
        "publisher_id": publishers.toArrow()["id"].to_pylist(),
        "bid": [0.0, 1.0],
        "custom_track": ["click"] * 7 + ["conversion", "qualified", "unqualified"],
    }
    assert events.num_rows == 2_000 * jobs.count()
    for column, pool in pools.items():
        observed_counts = Counter(events[column].to_pylist())
        assert observed_counts.keys() == set(pool)
        for value, weight in Counter(pool).items():
            expected = events.num_rows * weight / len(pool)
            assert abs(observed_counts[value] - expected) < 5 * math.sqrt(expected)
    combinations = set(collect_sorted_rows(events, "job_id", "campaign_id"))
    assert len(combinations) == len(pools["job_id"]) * len(set(pools["campaign_id"]))


def test_keys_are_unique_and_within_write_time_second(spark, awkward_dir):
    rows = [
        row
        for seed in (1, 2)
        for row in collect_sorted_rows(
            generate_tracking(spark, awkward_dir, seed=seed), "create_time", "ts"
        )
    ]
    first_tick = uuid.UUID(make_time_uuid(WRITE_TIME)).time
    assert len(set(rows)) == len(rows)
    for key_text, write_time in rows:
        key = uuid.UUID(key_text)
        assert (
            str(key) == key_text
            and key.version == 1
            and 0 <= key.time - first_tick < 10_000_000
        )
        assert write_time == datetime(2024, 3, 11)


def test_output_is_independent_of_partitioning(spark, awkward_dir, configure):
    tables = read_tables(spark, awkward_dir, "job", "master_publisher")
    expected = collect_sorted_rows(generate_events(*tables, 500, 42, WRITE_TIME))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    repartitioned = [table.repartition(5) for table in tables]
    assert (
        collect_sorted_rows(generate_events(*repartitioned, 500, 42, WRITE_TIME))
        == expected
    )


def test_empty_pools_yield_null_ids(spark):
    jobs = make_df(spark, schemas.JOB, [{"id": 3}])
    publishers = make_df(spark, schemas.AUDIT, [])
    events = generate_events(jobs, publishers, 4, seed=1)
    assert (
        collect_sorted_rows(events, "job_id", "group_id", "publisher_id")
        == [(3, None, None)] * 4
    )
