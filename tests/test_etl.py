from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from clickledger import schemas
from clickledger.functions import clock
from clickledger.functions.clock import utc
from clickledger.operators.events import INITIAL_CURSOR
from clickledger.plans.etl import run_etl
from clickledger.plans.lookups import CompanyFiles
from clickledger.plans.staging import LoadReport, load_staged_files, stage_fact
from clickledger.sources.location import Location
from clickledger.sources.stored_table import StoredTable, read_stored_table
from tests.builders import FACT_HEADER, make_event, make_df
from tests.comparison import collect_sorted_rows
from tests.failures import overtaken_by, stopping_before_commit_to

EVENTS = [
    make_event("2024-01-01 09:10:00", bid=0.1),
    make_event("2024-01-01 09:50:00", bid=1e-7, job_id=2**53 + 1),
    make_event("2024-01-01 09:20:00", create_time="junk"),
]


class EtlHarness:
    """Set up an event log, job table, staging area and warehouse table under one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.log = Location(f"{folder}/log")
        self.jobs = Location(f"{folder}/jobs")
        self.staging = f"{folder}/staging"
        self.table = StoredTable(spark, f"{folder}/result", schemas.HOURLY_FACT)
        self.jobs.append(make_df(spark, schemas.JOB, [{"id": 7, "company_id": 33}]))
        self.write(EVENTS)

    def write(self, events):
        self.log.append(make_df(self.spark, schemas.TRACKING, events))

    def run(self, cursor=None):
        return run_etl(
            self.spark, self.log, self.jobs, self.staging, self.table, cursor
        )

    def clicks(self):
        return self.table.read().agg(F.sum("clicks")).first()[0]


@pytest.fixture
def chain(spark, tmp_path):
    return EtlHarness(spark, tmp_path)


def test_run_reports_invalid_keys_and_staging_preserves_values(chain):
    result = chain.run()
    assert (result.rows_read, result.invalid_rows) == (3, 1)
    assert utc(result.next_cursor) == utc("2024-01-01 09:50:00")
    loaded_rows = collect_sorted_rows(
        chain.table.read(), "job_id", "spend_hour", "company_id"
    )
    assert loaded_rows == [(7, 0.1, 33), (2**53 + 1, 1e-7, None)]


def test_rerun_is_idempotent(chain):
    assert chain.run(INITIAL_CURSOR) == chain.run(INITIAL_CURSOR)
    assert chain.clicks() == 2


@pytest.mark.parametrize("stop_in", ["staging", "result"])
def test_restart_completes_interrupted_run(chain, tmp_path, stop_in):
    chain.table.create_if_absent()
    with stopping_before_commit_to(f"{tmp_path}/{stop_in}"):
        chain.run()
    assert chain.clicks() is None
    chain.run()
    assert chain.clicks() == 2


def test_incremental_runs_continue_after_empty_or_invalid_batches(chain):
    chain.run()
    assert chain.run().folder is None
    chain.write([make_event("2024-01-01 09:51:00", create_time="junk")])
    assert chain.run().invalid_rows == 1
    chain.write([make_event("2024-01-01 09:55:00")])
    assert chain.run().rows_read == 1
    assert chain.clicks() == 3


def test_slower_concurrent_run_fails(chain):
    with overtaken_by(chain.run, StoredTable, "append"), pytest.raises(FileExistsError):
        chain.run()
    assert chain.clicks() == 2


def test_defers_events_in_current_second_to_later_run(chain, monkeypatch):
    now = clock.current_second()
    chain.write([make_event(now)])
    chain.run()
    chain.write([make_event(now)])
    monkeypatch.setattr(clock, "current_second", lambda: now + timedelta(minutes=5))
    chain.run()
    assert chain.clicks() == 4


def test_float_ids_are_cast_losslessly_or_quarantined(spark, chain, tmp_path):
    ids = [98.0, 2.0**53 - 1, float("nan"), None, 0.5, float("-inf"), 2.0**53]
    events = make_df(spark, schemas.TRACKING, EVENTS[:1]).withColumn(
        "job_id", explode(lit(ids))
    )
    event_log = Location(f"{tmp_path}/floats")
    companies_path = Path(tmp_path, "companies.csv")
    event_log.append(events)
    companies_path.write_text("id,name\n98,Acme\n")
    for _ in range(2):
        result = run_etl(
            spark,
            event_log,
            CompanyFiles(str(companies_path)),
            chain.staging,
            chain.table,
            INITIAL_CURSOR,
        )
    assert (result.rows_read, result.rejected_rows) == (4, 3)
    loaded_rows = collect_sorted_rows(
        chain.table.read(), "job_id", "clicks", "company_id"
    )
    assert loaded_rows == [(0, 2, None), (98, 1, 98), (2**53 - 1, 1, None)]
    assert collect_sorted_rows(
        spark.read.parquet(result.quarantine), "job_id"
    ) == sorted(zip(ids[4:]))
    with pytest.raises(Exception, match="job_id is no exact integer"):
        event_log.read(spark, schemas.TRACKING).collect()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_integral_float_ids_as_bigint_in_all_formats(
    spark, tmp_path, file_format
):
    jobs = Location(str(tmp_path), file_format)
    jobs.append(
        spark.sql(
            "SELECT 98D AS id, 2F AS campaign_id, 3L AS group_id, 4L AS company_id"
        )
    )
    assert jobs.read(spark, schemas.JOB).dtypes == [
        (name, "bigint") for name in schemas.JOB.names
    ]
    assert collect_sorted_rows(jobs.read(spark, schemas.JOB)) == [(98, 2, 3, 4)]


def test_staging_appends_files_with_headers_and_quotes_null_company(spark, tmp_path):
    tracking = make_df(spark, schemas.TRACKING, EVENTS)
    jobs = make_df(spark, schemas.JOB_LOOKUP, [])
    stage_fact(
        tracking,
        jobs,
        str(tmp_path),
        until=utc("2024-01-01 09:10:00"),
        single_file=True,
    )
    (first_file,) = tmp_path.glob("*.csv")
    expected = [FACT_HEADER, '7,1,4,2,2024-01-01,9,0.1,1,0.1,0,0,0,Cassandra,""']
    assert first_file.read_text().splitlines() == expected
    stage_fact(
        tracking, jobs, str(tmp_path), utc("2024-01-01 09:10:00"), single_file=True
    )
    assert (
        len(list(tmp_path.glob("*.csv"))) == 2
        and first_file.read_text().splitlines() == expected
    )


def test_load_appends_atomically_and_quarantines_malformed_lines(
    spark, chain, tmp_path
):
    chain.run()
    # The malformed lines are synthetic test data.
    lines = [
        FACT_HEADER,
        '98.0,1.0,2.0,0.0,2024-01-02,3,1.5,10,0.15,0,0,0,Cassandra,""',
    ]
    lines += ["", FACT_HEADER, "98.0,1.0"]
    staged_file = Path(tmp_path, "old.csv")
    staged_file.write_text("\r\n".join(lines))
    with stopping_before_commit_to(chain.table.path):
        load_staged_files(spark, str(staged_file), chain.table, f"{tmp_path}/first-try")
    assert chain.clicks() == 2

    report = load_staged_files(
        spark, str(staged_file), chain.table, f"{tmp_path}/quarantine"
    )
    assert (
        report == LoadReport(loaded_lines=1, rejected_lines=3) and chain.clicks() == 12
    )
    rejected_rows = [
        ("old.csv", line_number, lines[line_number - 1]) for line_number in (3, 4, 5)
    ]
    assert (
        collect_sorted_rows(read_stored_table(spark, f"{tmp_path}/quarantine"))
        == rejected_rows
    )
