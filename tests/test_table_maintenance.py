"""Tests for the output and idempotency of merges, backfills and table repairs."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from clickledger import schemas
from clickledger.functions.clock import utc
from clickledger.plans import (
    companies,
    event_table,
    history,
    staged_files,
    star_schema,
    warehouse,
)
from clickledger.plans.refresh import open_fact_store, refresh_fact
from clickledger.quality.warehouse import find_rule_violations
from clickledger.sources.location import Location, read_table, read_tables
from clickledger.sources.stored_table import StoredTable, read_stored_table
from clickledger.statements import load_statements
from tests.builders import (
    FACT_HEADER,
    make_event,
    make_file_lines,
    make_df,
    write_data_dir,
)
from tests.comparison import assert_same_table, collect_sorted_rows, run_sql
from tests.failures import stopping_before_commit_to


@pytest.fixture
def fresh(spark, awkward_dir):
    return warehouse.fresh_rows(*read_tables(spark, awkward_dir, "tracking", "job"))


@pytest.fixture
def store(spark, awkward_dir, tmp_path):
    store = warehouse.open_warehouse_store(spark, f"{tmp_path}/warehouse")
    store.replace(read_table(spark, awkward_dir, "warehouse_events"))
    return store


def test_publish_appends_fact_rows_with_unique_ids(spark, awkward_dir, tmp_path):
    target = Location(f"{tmp_path}/published")
    first_run_df = warehouse.publish_warehouse_events(spark, awkward_dir, target)
    expected = run_sql(load_statements()["fresh_rows"], awkward_dir)
    assert first_run_df.schema == schemas.WAREHOUSE_EVENTS
    assert_same_table(first_run_df.drop("id"), expected.drop_columns("id"))
    second_run_df = warehouse.publish_warehouse_events(spark, awkward_dir, target)
    assert (
        second_run_df.count()
        == second_run_df.select("id").dropna().distinct().count()
        == 2 * expected.num_rows
    )


def test_merge_is_atomic_and_idempotent(store, fresh):
    original_df = store.read()
    with stopping_before_commit_to(store.path):
        warehouse.merge_into_warehouse(store, fresh)
    assert_same_table(store.read(), original_df)
    merged_df = warehouse.merge_into_warehouse(store, fresh).drop("action")
    assert_same_table(store.read(), merged_df)
    warehouse.merge_into_warehouse(store, fresh)
    assert_same_table(store.read(), merged_df)


def test_backfill_recovers_from_failure_and_preserves_other_partitions(
    store, fresh, awkward_dir
):
    other_dates = [None, date(2024, 1, 16), date(2024, 1, 24)]
    original_files = store.read(other_dates).inputFiles()
    date_range = date(2024, 1, 17), date(2024, 1, 23)
    with stopping_before_commit_to(store.path):
        warehouse.backfill_dates(store, fresh, *date_range)
    for _ in range(2):
        warehouse.backfill_dates(store, fresh, *date_range)
    assert_same_table(
        store.read(),
        run_sql(load_statements()["backfill_warehouse_dates"], awkward_dir),
    )
    assert store.read(other_dates).inputFiles() == original_files
    with pytest.raises(ValueError, match="before it starts"):
        warehouse.backfill_dates(store, fresh, *reversed(date_range))


def test_event_upsert_handles_failed_replayed_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    tracking_df = read_table(spark, awkward_dir, "tracking")
    batches = [
        tracking_df.filter(pmod(F.hash("ts", "bid"), lit(2)) == bucket)
        for bucket in (0, 1)
    ]
    store = event_table.open_event_store(spark, str(tmp_path))
    with stopping_before_commit_to(store.path):
        event_table.upsert_events(store, batches[0])
    assert store.read().isEmpty()
    for batch_df in (batches[1], batches[0], batches[1]):
        event_table.upsert_events(store, batch_df)
    assert_same_table(
        store.read(), run_sql(load_statements()["upsert_tracking"], awkward_dir)
    )


def test_upsert_deduplicates_edge_cases_in_existing_and_new_partitions(spark, tmp_path):
    epoch_event = make_event("1582-10-15", ts=utc("2024-03-01"))
    null_ts_event = make_event("2024-01-01", ts=None)
    nan_bid_event = make_event("2024-03-01", bid=float("nan"))
    null_job_event = make_event("2024-01-02", job_id=None)
    expected_rows = [epoch_event, null_ts_event, nan_bid_event, null_job_event]
    superseded_rows = [
        {**epoch_event, "ts": None},
        {**null_ts_event, "bid": None},
        {**nan_bid_event, "bid": 9.0},
        {
            **nan_bid_event,
            "create_time": nan_bid_event["create_time"].upper(),
            "ts": utc("2024-02-01"),
        },
    ]
    # The malformed key is synthetic test data.
    invalid_rows = [
        {**row, "create_time": key}
        for row in expected_rows
        for key in (None, "", "junk")
    ]
    data_dir = write_data_dir(
        tmp_path, tracking=(expected_rows + superseded_rows + invalid_rows) * 2
    )
    stored_df = event_table.upsert_tracking(spark, data_dir, cut=utc("2024-02-01"))
    assert_same_table(stored_df, make_df(spark, schemas.TRACKING, expected_rows))


def test_validation_preserves_all_rows_and_counts_violations_per_rule(
    spark, awkward_dir, tmp_path
):
    tracking_df = read_table(spark, awkward_dir, "tracking")
    result = event_table.validate_events(tracking_df, f"{tmp_path}/checked")
    assert_same_table(
        result.clean.union(result.quarantine.drop("reasons")), tracking_df
    )
    reason_rows = collect_sorted_rows(result.quarantine, "reasons")
    reasons = [rule for (text,) in reason_rows for rule in text.split(",")]
    assert result.rule_counts == {
        rule: reasons.count(rule) for rule in event_table.VALIDATION_RULES
    }
    assert all(result.rule_counts.values())


def test_company_lines_are_imported_or_quarantined_and_merge_is_idempotent(
    spark, awkward_dir, tmp_path
):
    company_df, lines_df = read_tables(spark, awkward_dir, "company", "company_csv")
    imported_df = companies.import_exports(lines_df, str(tmp_path))
    quarantined_df = read_stored_table(spark, f"{tmp_path}/quarantine")
    key_columns = ["file_name", "line_no"]
    processed_df = imported_df.select(key_columns).union(
        quarantined_df.select(key_columns)
    )
    assert_same_table(processed_df, lines_df.filter("line_no > 1").select(key_columns))

    store = StoredTable(spark, f"{tmp_path}/company", schemas.COMPANY)
    store.replace(company_df)
    merged_df = companies.merge_exports(store, imported_df).drop("action")
    second_run_df = companies.merge_exports(store, imported_df)
    assert collect_sorted_rows(second_run_df.select("action").distinct()) == [("kept",)]
    assert_same_table(store.read(), merged_df)


def test_staged_repair_stores_all_rows_and_changes_only_company_id(
    spark, awkward_dir, tmp_path
):
    lines_df, jobs_df = read_tables(spark, awkward_dir, "staged_result_csv", "job")
    staged_files.repair_companies(lines_df, jobs_df, str(tmp_path))
    repaired_df = read_stored_table(spark, str(tmp_path))
    unchanged_columns = schemas.HOURLY_FACT.names[:-1]
    assert_same_table(
        repaired_df.select(unchanged_columns),
        staged_files.parse_staged_rows(lines_df).select(unchanged_columns),
    )
    company_by_job = dict(collect_sorted_rows(jobs_df, "id", "company_id"))
    assert all(
        company_by_job.get(job_id) == company_id
        for job_id, company_id in collect_sorted_rows(
            repaired_df, "job_id", "company_id"
        )
    )


def test_warehouse_repair_clears_violations_without_losing_rows(
    spark, awkward_dir, tmp_path
):
    warehouse_df, jobs_df = read_tables(spark, awkward_dir, "warehouse_events", "job")
    repaired_df = warehouse.repair_rows(warehouse_df, jobs_df, str(tmp_path))
    assert find_rule_violations(repaired_df, jobs_df).isEmpty()
    quarantined_df = read_stored_table(spark, f"{tmp_path}/quarantine")
    assert_same_table(
        repaired_df.union(quarantined_df).select("id"), warehouse_df.select("id")
    )


def test_warehouse_repair_preserves_company_id_of_deleted_job(spark, tmp_path):
    row_defaults = {"dates": date(2024, 1, 1), "hours": 3, "company_id": 50}
    warehouse_df = make_df(
        spark,
        schemas.WAREHOUSE_EVENTS,
        [{"id": n, "job_id": n, **row_defaults} for n in (1, 2, 3)],
    )
    jobs_df = make_df(spark, schemas.JOB, [{"id": 1, "company_id": 33}, {"id": 2}])
    repaired_df = warehouse.repair_rows(warehouse_df, jobs_df, str(tmp_path))
    assert collect_sorted_rows(repaired_df, "job_id", "company_id") == [
        (1, 33),
        (2, None),
        (3, 50),
    ]


@pytest.mark.parametrize("day", [date(2024, 1, 14), date(2024, 7, 14)])
def test_history_uses_highest_priority_source_per_hour_and_can_be_refreshed(
    spark, tmp_path, day
):
    key_fields = {
        "job_id": 7,
        "publisher_id": 1,
        "campaign_id": 4,
        "group_id": 2,
        "dates": day,
    }
    published_rows = [
        {"id": hour, "hours": hour, "clicks": 300, **key_fields} for hour in (1, 2, 3)
    ]
    staged_lines = [f"7,1,4,2,{day},{hour},20,20,1,0,0,0,Cassandra," for hour in (1, 2)]
    events = [
        make_event(f"{day} 01:00"),
        make_event(f"{day} 04:00", ts=None),
        make_event(f"{day} 05:00"),
    ]
    refresh_inputs = make_df(spark, schemas.TRACKING, events), make_df(
        spark, schemas.JOB, []
    )
    sources = (
        make_df(spark, schemas.WAREHOUSE_EVENTS, published_rows),
        make_df(
            spark,
            schemas.FILE_LINES,
            make_file_lines("a.csv", FACT_HEADER, *staged_lines),
        ),
        *refresh_inputs,
    )
    store = open_fact_store(spark, str(tmp_path))
    history.rebuild_history(store, *sources, until=utc(f"{day} 04:30"))
    expected = [(1, 1), (2, 20), (3, 300), (4, 1)]
    assert collect_sorted_rows(store.read(), "Hour", "clicks") == expected
    refresh_fact(store, *refresh_inputs)
    assert collect_sorted_rows(store.read(), "Hour", "clicks") == [*expected, (5, 1)]
    with pytest.raises(ValueError, match="has been refreshed"):
        history.rebuild_history(store, *sources)


def test_star_schema_load_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        star_df = star_schema.build_star_schema(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        star_df, run_sql(load_statements()["build_star_schema"], awkward_dir)
    )
    fact_df, publishers_df = (
        read_stored_table(spark, f"{tmp_path}/{name}") for name in ("fact", "publisher")
    )
    assert not any(name.endswith("_name") for name in fact_df.columns)
    source_publisher_ids = collect_sorted_rows(
        read_table(spark, awkward_dir, "master_publisher"), "id"
    )
    assert set(source_publisher_ids) <= set(
        collect_sorted_rows(publishers_df, "publisher_id")
    )
    for invalid_dim_df in (publishers_df.limit(0), publishers_df.union(publishers_df)):
        with pytest.raises(ValueError, match="must have one member"):
            star_schema.check_referential_integrity(
                fact_df, {"publisher": invalid_dim_df}
            )
