import json
from datetime import date

import pytest

from clickledger import cli, schemas
from clickledger.functions.clock import utc
from clickledger.sources.location import read_table
from clickledger.sources.stored_table import read_stored_table
from tests.builders import make_event, make_df, write_data_dir
from tests.comparison import collect_sorted_rows


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout, parsed if JSON."""
    events = [make_event("2024-01-01 09:00:00"), make_event("2024-01-02")]
    events.append(make_event("2024-01-02", create_time=""))
    write_data_dir(
        tmp_path, tracking=events, job=[{"id": 7}], master_publisher=[{"id": 1}]
    )

    def run_command(cmd):
        cli.main(cmd.replace("~", str(tmp_path)).split(), spark)
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith(("{", "[")) else stdout

    return run_command


INPUT_ARGS = "--tracking ~/tracking.parquet --jobs ~/job.parquet"


def test_etl_resumes_from_saved_cursor(spark, command, tmp_path):
    cmd = f"etl {INPUT_ARGS} --staging ~/staging --table ~/result"
    assert command(f"{cmd} --until 2024-01-01T12:00:00+01:00")["rows_read"] == 1
    assert command(cmd)["invalid_rows"] == 1
    assert read_stored_table(spark, f"{tmp_path}/result").count() == 2
    assert "Cassandra" in command("export --store ~/result")


def test_future_timestamp_does_not_advance_cursor(command, tmp_path):
    events = [make_event("2024-01-01"), make_event("2024-01-01", ts=utc("2999-01-01"))]
    write_data_dir(tmp_path, tracking=events)
    report = command(f"etl {INPUT_ARGS} --staging ~/staging --table ~/result")
    assert utc(report["next_cursor"]) == utc("2024-01-01")


def test_legacy_lookup_can_replace_job_table(spark, command, tmp_path):
    (tmp_path / "companies.csv").write_text("id\n7\n")
    cmd = "etl --tracking ~/tracking.parquet --staging ~/staging --table ~/result"
    with pytest.raises(SystemExit, match="either"):
        command(cmd)
    command(f"{cmd} --company-files ~/companies.csv")
    assert collect_sorted_rows(
        read_stored_table(spark, f"{tmp_path}/result"), "company_id"
    ) == [(7,), (7,)]


def test_cycle_archive_and_stream_finish_commands(spark, command, tmp_path):
    source_args = "--jobs ~/job.parquet --publishers ~/master_publisher.parquet --tracking ~/events"
    cycle_cmd = (
        f"cycle {source_args} --staging ~/staging --table ~/result --count 5 --seed 1"
    )
    (report,) = command(f"{cycle_cmd} --run-no 1 --run-time 2024-03-12")
    assert (report["run_no"], report["rows_read"]) == (1, 5)
    assert command("archive --store ~/events --folder ~/old --cut-off 2024-04-01") == {
        "moved_dates": ["2024-03-12"]
    }
    command("stream --kind closed-hours --source ~/track* --folder ~/hours --finish")
    assert read_stored_table(spark, f"{tmp_path}/hours/hours").count() == 2


def test_staging_and_loading_as_separate_steps(command):
    command(f"stage {INPUT_ARGS} --staging ~/staging --cursor 2000-01-01 --single-file")
    report = command("load --files ~/staging --table ~/result --quarantine ~/rejects")
    assert report == {"loaded_lines": 2, "rejected_lines": 0}


def test_table_maintenance(spark, command, tmp_path):
    refresh_report = command(f"refresh {INPUT_ARGS} --store ~/fact")
    assert refresh_report == {"changed_dates": ["2024-01-01", "2024-01-02"]}
    command(
        f"backfill {INPUT_ARGS} --store ~/warehouse --first 2024-01-02 --last 2024-01-02"
    )
    assert read_stored_table(spark, f"{tmp_path}/warehouse").count() == 1
    command(f"merge {INPUT_ARGS} --store ~/warehouse")
    command("upsert-events --tracking ~/tracking.parquet --store ~/events")
    command("copy-jobs --jobs ~/job.parquet --store ~/lookup")
    for name, expected_count in {"warehouse": 2, "events": 2, "lookup": 1}.items():
        assert read_stored_table(spark, f"{tmp_path}/{name}").count() == expected_count
    assert (
        command("validate --tracking ~/tracking.parquet --folder ~/checked")["bad_uuid"]
        == 1
    )


def test_generated_events_stream_into_fact_table(spark, command, tmp_path):
    dimension_args = "--jobs ~/job.parquet --publishers ~/master_publisher.parquet"
    command(f"generate {dimension_args} --output ~/landing --count 30 --seed 1")
    cmd = "stream --kind hourly-fact --source ~/landing --folder ~/live --once"
    with pytest.raises(SystemExit, match="needs --jobs"):
        command(cmd)
    command(f"{cmd} --jobs ~/job.parquet")
    (row,) = read_stored_table(spark, f"{tmp_path}/live/fact").collect()
    assert row.clicks + row.conversion + row.qualified + row.unqualified == 30


def test_reads_table_config_from_json_file(spark, command, tmp_path):
    table_config = {
        "path": f"{tmp_path}/out",
        "format": "csv",
        "options": {"header": "true"},
    }
    (tmp_path / "out.json").write_text(json.dumps(table_config))
    command("run --job latest_event_time --data-dir ~ --output @~/out.json")
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text().split("\n")[:2] == [
        "latest_time",
        "2024-01-02 00:00:00",
    ]


def test_import_tables_loads_csv_exports(spark, command, tmp_path):
    make_df(spark, schemas.JOB, [{"id": 1}]).write.csv(f"{tmp_path}/jobs", header=True)
    profile = command("import-tables --exports job=~/jobs --folder ~/tables")
    assert {column["column_name"] for column in profile} == set(schemas.JOB.names)
    assert "|1 " in command("run --job extract_job_dimension --data-dir ~/tables")


def test_stored_tables_can_be_used_as_command_inputs(spark, command, tmp_path):
    command("upsert-events --tracking ~/tracking.parquet --store ~/events")
    command("copy-jobs --jobs ~/job.parquet --store ~/lookup")
    lookup_config = {"path": f"{tmp_path}/lookup", "columns": {"id": "job_id"}}
    (tmp_path / "lookup.json").write_text(json.dumps(lookup_config))
    cmd = "fact --tracking ~/events --jobs @~/lookup.json --output"
    assert command(f"{cmd} ~/fact") == {"rows_read": 2, "invalid_rows": 0}
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 2
    with pytest.raises(ValueError, match="is a stored table"):
        command(f"{cmd} ~/events")


def test_job_parameters_are_parsed_from_strings(spark, command, tmp_path):
    cmd = "run --job extract_new_events --data-dir ~ --output ~/new --parameters"
    command(f"{cmd} cursor=2024-01-01T09:00:00")
    assert spark.read.parquet(f"{tmp_path}/new").count() == 2
    with pytest.raises(SystemExit, match="takes .'cursor'."):
        command(f"{cmd} since=2024-01-01")


def test_staging_and_warehouse_maintenance(spark, command, tmp_path):
    for _ in range(2):
        command(
            f"stage {INPUT_ARGS} --staging ~/staging --cursor 2000-01-01 --single-file"
        )
        command("load --files ~/staging --table ~/result --quarantine ~/rejects")
    command("audit-staging --files ~/staging --output ~/manifest")
    assert (
        spark.read.parquet(f"{tmp_path}/manifest").dropna(subset="rerun_of").count()
        == 1
    )
    command("fold-staging --files ~/staging --store ~/folded")
    assert read_stored_table(spark, f"{tmp_path}/folded").count() == 2
    assert len(command("compact --store ~/result")["superseded_folders"]) == 2
    assert read_stored_table(spark, f"{tmp_path}/result").count() == 6


def test_merge_companies_is_idempotent(command, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "company.csv").write_text(
        "\n".join(["header", "5" + "," * 17, "6,cut"])
    )
    cmd = "merge-companies --files ~/company.csv --store ~/company --folder ~/import"
    assert [command(cmd), command(cmd)] == [{"inserted": 1}, {"kept": 1}]


def test_merge_into_migrated_warehouse_table(spark, command, tmp_path):
    ids = {"id": 5, "job_id": 7, "publisher_id": 1, "campaign_id": 4, "group_id": 2}
    stale_row = {**ids, "dates": date(2024, 1, 1), "hours": 9, "clicks": 99}
    write_data_dir(tmp_path, warehouse_events=[stale_row])
    command(
        "copy-table --source ~/warehouse_events.parquet --name warehouse_events --data-dir ~/d"
    )
    command(f"merge {INPUT_ARGS} --store ~/d/warehouse_events.parquet")
    merged_df = read_table(spark, f"{tmp_path}/d", "warehouse_events")
    assert collect_sorted_rows(merged_df, "id", "clicks") == [(None, 1), (5, 1)]
