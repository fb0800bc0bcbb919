"""End-to-end tests for each CLI command, from argument parsing to printed output."""

import pytest

from desklens import cli
from desklens.queries.catalog import available_queries, get_query_summary
from desklens.queries.inputs import ACCOUNTS, FEED, TICKETS, table_path
from tests.builders import frame, collect_sorted_rows, make_ticket


@pytest.fixture
def desklens(spark, capsys, awkward_dir, tmp_path):
    """Run a CLI command, expanding placeholders like ``{tickets}``, and return stdout without spaces."""
    table_names = {
        "tickets": TICKETS,
        "feed": FEED,
        "accounts": ACCOUNTS,
        "inbox": "ticket_inbox",
    }
    paths = {
        alias: table_path(awkward_dir, name) for alias, name in table_names.items()
    }

    def run(command: str) -> str:
        cli.main(
            [
                arg.format(out=tmp_path, data=awkward_dir, **paths)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_pipeline_from_sample_tickets_to_dashboard(desklens):
    assert "|total|NULL|300|" in desklens(
        "generate {out}/export --count 300 --end 2024-04-01"
    )
    assert "|total|NULL|300|" in desklens("load {out}/export {out}/raw")
    assert "|sla_status|" in desklens("etl {out}/raw {out}/marts --limits High=0")
    report = desklens("analyze {out}/marts/processed_tickets")
    assert "|breach_rate|High|100.0|" in report and "|breach_rate|Low|0.0|" in report
    metrics = desklens("dashboard {out}/marts/processed_tickets --priority High")
    assert "|sla_breach_rate|NULL|100.0|" in metrics and "Low" not in metrics
    assert report.index("|hourly_count|2|") < report.index("|hourly_count|10|")


def test_full_pipeline_accepts_validated_tickets(desklens):
    desklens("validate {tickets} {out}/valid {out}/rejected")
    assert "|category_metrics|" in desklens("run {out}/valid {out}/marts")


def test_dashboard_shows_filter_options_and_paginated_rows(desklens):
    desklens("etl {tickets} {out}")
    assert "|NULL|\n" in desklens("dashboard {out}/processed_tickets --show choices")
    options = "--show rows --no-priority --page 2 --page-size 3"
    page = desklens(f"dashboard {{out}}/processed_tickets {options}")
    assert page.count("|TICK-") == page.count("|Unknown|") == 3


@pytest.mark.parametrize(
    "line",
    ["merge processed-tickets {tickets} {feed} {out}", "stream enrich {tickets} {out}"],
)
def test_jobs_use_custom_sla_limits(desklens, line):
    stdout = desklens(f"{line} --limits Unheard-of=1")
    assert "|Unknown|" in stdout and "SLA|" not in stdout


def test_models_use_custom_sla_limits(desklens):
    assert "|0|NULL|" in desklens(
        "train breach-risk {tickets} {out}/m --limits Unheard-of=1"
    )
    command = "predict breach-risk {tickets} {out}/m {out}/risks --limits Unheard-of=1"
    assert "|TICK-" not in desklens(command)


@pytest.mark.parametrize(
    ("line", "printed"),
    [
        ("publish {tickets} {feed} {out}", "|top_category|"),
        ("audit {tickets} {feed} {out}", "|after_delete|"),
        ("ingest {inbox} {out}/raw {out}/rejected", "|malformed|"),
        ("validate {tickets} {out}/valid {out}/rejected", "|repeated|"),
        ("clean {tickets} {out}", "|total|NULL|400|"),
        ("backfill {tickets} {out} --max-days 2", "|2024-02-26|"),
        ("history {feed} {out}", "|valid_from|"),
        ("merge tickets {tickets} {feed} {out} --compact --buckets 2", "|ticket_id|"),
        ("stream dashboard {feed} {out} --export {tickets}", "|Critical|"),
    ],
)
def test_jobs_print_expected_output(desklens, line, printed):
    assert printed in desklens(line)


@pytest.mark.parametrize(
    ("model", "measure"), [("routing", "accuracy"), ("breach-risk", "bias")]
)
def test_train_then_predict(desklens, model, measure):
    assert measure in desklens(
        f"train {model} {{tickets}} {{out}}/model --accounts {{accounts}}"
    )
    assert "|TICK-" in desklens(
        f"predict {model} {{tickets}} {{out}}/model {{out}}/predictions"
    )


def test_query_writes_all_rows_regardless_of_display_limit(spark, desklens, tmp_path):
    desklens("--rows 1 query weekday_hour_load {data} --output {out}")
    assert len(collect_sorted_rows(spark.read.parquet(str(tmp_path)))) == 7 * 24


def test_query_rejects_table_with_missing_column(spark, desklens, capsys, tmp_path):
    frame(spark, [make_ticket("T-1")]).drop("priority").write.parquet(
        table_path(tmp_path, TICKETS)
    )
    with pytest.raises(SystemExit, match="1"):
        desklens("query sla_by_priority {out}")
    assert "lacks priority:string" in capsys.readouterr().err


def test_help_includes_every_query_summary(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        get_query_summary(query) in stdout for query in available_queries().values()
    )


def test_missing_table_prints_single_line_error(desklens, capsys):
    with pytest.raises(SystemExit, match="1"):
        desklens("etl {out}/nowhere {out}/marts")
    assert capsys.readouterr().err.endswith(
        "nowhere is missing or cannot be read as Parquet\n"
    )
