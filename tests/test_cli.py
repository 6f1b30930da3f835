"""End-to-end CLI tests, from CSV and event input folders to reports."""

import csv
import io
import json
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest

from cartilha.cli.main import ERROR, FINISHED_WITH_FAILURES, SUCCESS, main
from cartilha.tables import MUNICIPALITY, RATE_GAP
from tests import example
from tests.builders import write_files
from tests.comparison import assert_rows_equal
from tests.example import ALFA, BETA, make_event_json


def to_csv(table, rows):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, table.delivered_columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def run(*args):
    with redirect_stdout(io.StringIO()) as output:
        return main([str(arg) for arg in args]), output.getvalue()


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Build a lake by ingesting the example dataset as CSV files, then consuming one event."""
    base_dir = tmp_path_factory.mktemp("site")
    files = {
        table.file_name: to_csv(table, rows) for table, rows in example.SOURCES.items()
    }
    staging = write_files(
        base_dir / "staging", {"a.json": make_event_json("a", ALFA, 90)}
    )
    options = ("--lake", base_dir / "lake", "--database", "site_gold")
    batch_result = run(*options, "batch", write_files(base_dir / "landing", files))
    consume_result = run(*options, "consume", staging)
    return SimpleNamespace(
        options=options, staging=staging, batch=batch_result, consume=consume_result
    )


def test_batch_command_prints_summary_per_layer(site):
    exit_code, output = site.batch
    summary = json.loads(output)
    assert exit_code == SUCCESS
    assert [summary[layer]["status"] for layer in ("bronze", "silver", "gold")] == [
        "sucesso"
    ] * 3
    expected = {
        "table": "municipio",
        "year": 2024,
        "status": "gravado",
        "rows": 6,
        "quarantined": 1,
        "error": None,
    }
    assert expected in summary["silver"]["items"]


def test_written_report_includes_consumed_event(spark, site, tmp_path):
    assert json.loads(site.consume[1])["processed"] == 1
    assert run(
        *site.options, "--output", tmp_path / "gaps", "largest-gaps", "--year", 2024
    ) == (SUCCESS, "")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gaps")).select(MUNICIPALITY, RATE_GAP),
        [(ALFA, 35)],
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["audit"], "linhas_duplicadas"),
        (["build-gold", "--changed", "uf:2024"], "desigualdade_por_rede_uf"),
        (["build-history"], '"periods": 6'),
        (["build-pupils"], '"rows": 6'),
        (["catch-up"], '"items": []'),
        (["census"], "indicador_vs_meta_brasil"),
        (["collection-priority"], "baixa_participacao"),
        (["duplicates"], ALFA),
        (["forecast-attainment", "--year", "2024"], "0.5"),
        (["forecast-rate", "--year", "2024"], "72.0"),
        (["lookup-impact"], "nome_municipio"),
        (["margins"], "inconclusivo"),
        (["national-trend"], "-1.0"),
        (["rates", ALFA, "--year", "2024"], "streaming"),
        (["reconcile"], "15.0"),
        (["replay"], "90.0"),
        (["revisions"], "mudanca"),
        (["scorecards"], "35.0"),
        (["snapshots"], "ibge_uf_map"),
        (
            [
                "sql",
                "SELECT min(deficit_meta) FROM site_gold.indicador_vs_meta_municipal",
            ],
            "-6.0",
        ),
        (["state-deficits", "--year", "2024"], "-3.0"),
        (["state-gaps", "--year", "2024"], "64.0"),
        (["stored-years"], "meta_alfabetizacao_uf"),
        (["swings"], "2.0"),
        (["track-model"], "rmse_modelo_antigo"),
        (["trajectories"], "72.0"),
        (["unmatched-municipalities"], BETA),
        (["unmeasured-states"], "SP"),
        (["vulnerability", "--year", "2024"], ALFA),
        (["vulnerability-levels", "--year", "2024", "--groups", "2"], "inercia"),
        (["worst-deficits", "--year", "2024", "--limit", "1"], "Alfa"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_command_succeeds_on_populated_lake(site, command, expected):
    exit_code, output = run(*site.options, *command)
    assert exit_code == SUCCESS and expected in output


def test_upsert_and_replay_refresh_gold(spark, tmp_path, archive):
    def read_max_gap():
        gaps_df = spark.read.parquet(
            f"{tmp_path}/lake/gold/desigualdade_por_rede_municipio"
        )
        return gaps_df.selectExpr(f"max({RATE_GAP})").first()[0]

    options = ("--lake", tmp_path / "lake", "--archive", archive)
    run(*options, "catch-up")
    staging = write_files(
        tmp_path / "staging", {"a.json": make_event_json("a", ALFA, 90)}
    )
    run(*options, "consume", staging, "--up-to", "bronze")
    report = json.loads(run(*options, "upsert", "--by-event-time")[1])
    assert (
        report["status"],
        report["atualizado"],
        report["criado"],
        read_max_gap(),
    ) == ("sucesso", 1, 0, 35)

    run(*options, "build-silver", "--changed", "municipio:2024")
    run(*options, "catch-up")
    assert read_max_gap() == 10
    run(*options, "replay")
    assert read_max_gap() == 35


def test_monitor_reads_staging_folder_directly(site):
    exit_code, output = run(*site.options, "monitor", "deficit", site.staging)
    assert exit_code == SUCCESS and "24.0" in output


def test_exit_codes_distinguish_item_failures_from_startup_errors(site, tmp_path):
    assert (
        run(*site.options, "build-silver", "--changed", "uf:2024", "uf:2030")[0]
        == FINISHED_WITH_FAILURES
    )
    assert run("--lake", tmp_path, "audit")[0] == ERROR
    assert run("--lake", tmp_path, "register")[0] == ERROR


def test_ingest_without_csv_files_reports_all_tables_missing(spark, tmp_path):
    exit_code, output = run(
        "--lake",
        tmp_path / "lake",
        "ingest",
        write_files(tmp_path / "landing", {"readme.txt": ""}),
    )
    assert exit_code == FINISHED_WITH_FAILURES
    assert [item["status"] for item in json.loads(output)["items"]] == ["ausente"] * 9
