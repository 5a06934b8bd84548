"""Tests for JDBC reads and writes, using the embedded in-memory Derby bundled with Spark."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from clickledger import schemas
from clickledger.operators.events import INITIAL_CURSOR
from clickledger.plans.etl import etl_end_to_end, run_etl
from clickledger.plans.fact import build_fact_from_sources
from clickledger.plans.lookups import (
    PUBLISHER_IDS,
    as_job_source,
    copy_job_dimension,
    build_key_pools,
)
from clickledger.plans.warehouse import publish_warehouse_events
from clickledger.sources.database import DatabaseTable, partition_by_id
from clickledger.sources.location import Location, read_table, table_location
from tests.builders import make_event, make_df, write_data_dir
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.failures import overtaken_by


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def data_dir(tmp_path):
    events = [make_event(f"2024-01-01 0{hour}:00:00", job_id=hour) for hour in range(5)]
    return write_data_dir(
        tmp_path / "data", tracking=events, job=[{"id": 1, "company_id": 3}]
    )


@pytest.mark.parametrize("ids", [[], [5], [-9, 0, 1, 2, 3, 2**53 + 1, 2**62]])
def test_partitioned_read_returns_each_job_exactly_once(spark, url, tmp_path, ids):
    source = Location.jdbc(url, "job")
    source.append(
        make_df(spark, schemas.JOB, [{"id": job_id, "group_id": 1} for job_id in ids])
    )
    for connections in (1, 4):
        lookup = copy_job_dimension(spark, source, str(tmp_path), connections)
        assert collect_sorted_rows(lookup) == [
            (job_id, None, 1, None) for job_id in ids
        ]
    num_partitions = (
        partition_by_id(spark, source, "id", 4)
        .read(spark, schemas.JOB)
        .rdd.getNumPartitions()
    )
    assert num_partitions == (4 if len(ids) > 1 else 1)


def test_pushes_down_queries_and_casts_columns(spark, url):
    jobs = Location.jdbc(url, "job")
    jobs.append(
        spark.sql(
            "SELECT '98.0' AS id, 2D AS campaign_id, 3 AS group_id, 4 AS company_id"
        )
    )
    Location.jdbc(url, "publisher").append(
        make_df(spark, PUBLISHER_IDS, [{"id": 6}, {"id": 6}])
    )
    publishers = Location.jdbc_query(url, 'SELECT DISTINCT "id" FROM publisher')
    pools = collect_sorted_rows(
        build_key_pools(spark, jobs, publishers), "pool", "key_id", "weight"
    )
    assert pools == [
        ("campaign", 2, 1),
        ("group", 3, 1),
        ("job", 98, 1),
        ("publisher", 6, 1),
    ]


def test_etl_database_load_is_idempotent(spark, url, data_dir, tmp_path):
    table = DatabaseTable(spark, Location.jdbc(url, "hourly"), schemas.HOURLY_FACT)
    sources = table_location(data_dir, "tracking"), table_location(data_dir, "job")
    for cursor in (None, INITIAL_CURSOR, None):
        run_etl(spark, *sources, f"{tmp_path}/staging", table, cursor)
    assert_same_table(table.read(), etl_end_to_end(spark, data_dir))


def test_slower_concurrent_load_fails(spark, url, data_dir, tmp_path):
    table = DatabaseTable(spark, Location.jdbc(url, "hourly"), schemas.HOURLY_FACT)
    sources = table_location(data_dir, "tracking"), table_location(data_dir, "job")

    def run():
        run_etl(spark, *sources, f"{tmp_path}/staging", table)

    with overtaken_by(run, DatabaseTable, "append"), pytest.raises(
        RuntimeError, match="Another"
    ):
        run()
    assert table.read().count() == 5


def test_job_source_supports_jdbc_query_option(spark, url, tmp_path):
    Location.jdbc(url, "job").append(
        make_df(spark, schemas.JOB, [{"id": n} for n in range(9)])
    )
    source = Location(
        format="jdbc", options={"url": url, "query": 'SELECT * FROM job WHERE "id" > 2'}
    )
    lookup = copy_job_dimension(spark, source, str(tmp_path))
    assert collect_sorted_rows(lookup, "job_id") == [(n,) for n in range(3, 9)]


def test_append_is_atomic_and_deduplicates_only_retried_writes(spark, url, monkeypatch):
    table = DatabaseTable(spark, Location.jdbc(url, "ids"), PUBLISHER_IDS)
    table.create_if_absent()
    input_df = spark.range(8, numPartitions=2).select((col("id") % 3).alias("id"))
    with pytest.raises(Exception, match="truncation"):
        table.append(input_df, {"too long": "x" * 5_000})
    assert table.read().isEmpty()

    original_append = Location.append

    def append_with_simulated_retry(location, df):
        original_append(location, df)
        original_append(location, df)

    monkeypatch.setattr(Location, "append", append_with_simulated_retry)
    table.append(input_df, {"step": 1})
    assert_same_table(table.read(), input_df)
    assert table.mark("step") == 1 and table.mark("too long") is None


def test_publishes_to_database_table(spark, url, data_dir):
    for _ in range(2):
        published = publish_warehouse_events(
            spark, data_dir, Location.jdbc(url, "published")
        )
    assert published.columns == schemas.WAREHOUSE_EVENTS.names
    assert len(set(collect_sorted_rows(published, "id"))) == published.count() == 10


def test_warehouse_bulk_loads_each_staged_run_once(spark, url, data_dir, tmp_path):
    # Derby does not support COPY, so this stub statement records the staging path instead.
    statement = """INSERT INTO $table ("sources") VALUES ('$folder')"""
    table = DatabaseTable(
        spark, Location.jdbc(url, "hourly", statement), schemas.HOURLY_FACT
    )
    sources = table_location(data_dir, "tracking"), table_location(data_dir, "job")
    for _ in range(2):
        result = run_etl(
            spark, *sources, f"file://{tmp_path}/today's", table, INITIAL_CURSOR
        )
    ((staged_dir,),) = collect_sorted_rows(table.read(), "sources")
    assert f"file://{staged_dir}" == result.folder and list(
        Path(staged_dir).glob("part-*.csv")
    )
    assert table.mark("cursor") == result.next_cursor


def test_copied_lookup_builds_same_fact_as_job_table(spark, url, data_dir, tmp_path):
    jobs = Location.jdbc(url, "job")
    jobs.append(read_table(spark, data_dir, "job"))
    copy_job_dimension(spark, jobs, f"{tmp_path}/lookup")
    tracking = table_location(data_dir, "tracking")
    fact_from_lookup = build_fact_from_sources(
        spark, tracking, as_job_source(f"{tmp_path}/lookup")
    )
    assert_same_table(fact_from_lookup, build_fact_from_sources(spark, tracking, jobs))
