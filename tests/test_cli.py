import pytest

from parcel_ledger.__main__ import CARRIER_CREDENTIALS_ENV_VAR, JOBS, main
from parcel_ledger.statements import build_statement
from tests.comparison import assert_matches_sql
from tests.inspection import read_target_table

# Commands that together cover every option type, mapped to their expected row counts.
EXAMPLES = {
    "top_lanes --top 3": 3,
    "identifier_cardinality --columns sender_state receiver_state": 2,
    "extract_catch_up --target-dir {target} --first-run 2026-02-27 --last-run 2026-02-28": 2,
    "named_table_extract --target-dir {target} --table void_state --limit 3 --mode append": 3,
    "multi_table_copy --target-dir {target} --tables void_state retired": 2,
    "invoice_csv_export --target-dir {target} --page-size 100 --max-pages 2 --run-time 2026-03-01T02:00": 200,
    "newest_invoice_lines --target-dir {target} --sample-size 5": 5,
    "void_age_scenarios --target-dir {target} --as-of 2026-02-28 --bands Any:0:200": 1,
    "void_work_list --target-dir {target} --retry-errors --ignore-state --list-name none.csv": 0,
    "daily_void_run --target-dir {target} --as-of 2000-01-01 --steps extract filter": 0,
}


@pytest.fixture
def command(spark, small_dir, target):
    return lambda line: main(
        [
            *(arg.format(target=target) for arg in line.split()),
            "--source-dir",
            small_dir,
        ]
    )


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_a_subcommand_with_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and JOBS[name].__doc__.splitlines()[0] in capsys.readouterr().out
    )


@pytest.mark.parametrize("line", EXAMPLES)
def test_command_accepts_job_options_and_writes_output(spark, command, tmp_path, line):
    assert command(f"{line} --output {tmp_path / 'rows'}") == 0
    assert spark.read.parquet(str(tmp_path / "rows")).count() == EXAMPLES[line]


@pytest.mark.parametrize("name", ["void_outcome_merge", "stream_void_state"])
def test_initial_outcome_merge_preserves_source_state(
    spark, command, small_dir, target, name
):
    assert command(f"{name} --target-dir {target}") == 0
    assert_matches_sql(
        read_target_table(spark, target, "void_state"),
        build_statement("void_outcome_merge"),
        small_dir,
    )


def test_report_prints_rows_for_as_of_date(command, capsys):
    assert command("window_advice --as-of 2040-01-01") == 0
    stdout = capsys.readouterr().out
    assert "has_overlap" in stdout and "false" in stdout and "true" not in stdout


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("named_table_extract --table parcels", "no table 'parcels'"),
        ("daily_void_run --steps filter --target-dir {target}", "filter step failed"),
        ("daily_void_run --steps tea", "steps must be some of"),
        ("label_only_filter --start-days 88 --end-days 89", "window cannot start"),
        ("label_only_filter --lines-path {target}/nowhere", "Path does not exist"),
        (
            "poll_tracking_service --token-url none --tracking-url none",
            "id:secret pairs",
        ),
    ],
)
def test_invalid_input_prints_error_and_exits_with_status_1(
    command, capsys, monkeypatch, line, message
):
    monkeypatch.delenv(CARRIER_CREDENTIALS_ENV_VAR, raising=False)
    assert command(line) == 1
    assert message in capsys.readouterr().err


def test_rejects_option_unsupported_by_job(command, capsys):
    with pytest.raises(SystemExit):
        command("top_lanes --as-of 2026-01-01")
    assert "unrecognized arguments: --as-of" in capsys.readouterr().err
