"""Tests for reading, validating and ingesting CSV deliveries stored in a table or a folder."""

import csv
import json
from pathlib import Path

import pytest

from cartilha import tables
from cartilha.lake import Lake
from cartilha.plans import delivery_checks, delivery_profile, ingest, new_columns
from cartilha.plans.batch import run_batch
from cartilha.runs import Status
from cartilha.sources import landing
from cartilha.sources.landing import (
    NO_HEADER_ERROR,
    TOO_MANY_FIELDS_ERROR,
    FolderDelivery,
    PackedDelivery,
)
from cartilha.sources.snapshots import OTHER_FIELDS, SnapshotStore
from cartilha.tables import (
    INGESTED_AT,
    MUNICIPAL_RESULTS,
    MUNICIPALITY,
    NEW_COLUMNS,
    RATE,
    TARGET,
    YEAR,
)
from tests.builders import get_file_digests, create_df, settings, write_files
from tests.comparison import assert_rows_equal, collect_rows

# Synthetic files that reproduce the data quality issues found in source files.
FILES = {
    "plain/municipio.csv": "ano,id_municipio,rede,taxa_alfabetizacao\n2025,0110001,3,61.5\n2025,0110001,3,61.5\n",
    "São João+1/municipio.csv": '\ufeff"rede","ano","id_municipio"\r\n\r\n3.0,2026.0," 11,""x"""\r\n2,2026\r\n',
    "extra/municipio.csv": 'ano,taxa_alfabetizacao,Nota.1,ano\n2025,"61,5","a, b",1999\nNA,7,,\nhoje,NaN,,',
    "wide/municipio.csv": "ano,id_municipio\n2025,1\n2025,2,3\n",
    "empty/municipio.csv": "",
    "header/uf.csv": "\nano,sigla_uf\n",
    "_sul/.novo/ibge_uf_map.csv": "ibge_code,uf\n11,RO\n12,NA\n",
    "plain/MUNICIPIO.CSV": "ano\n2025\n",
    "plain/_NOTAS.CSV": "nota\n",
}
EXPECTED_RECORDS = [
    (2025, "0110001", 3, 61.5),
    (2025, "0110001", 3, 61.5),
    (2026, ' 11,"x"', 3, None),
    (2026, None, 2, None),
    (2025, None, None, None),
]
COMPARED_COLUMNS = (YEAR, MUNICIPALITY, "rede", RATE)


def make_packed_delivery(spark, files):
    return PackedDelivery(
        create_df(spark, "caminho string, conteudo string", files.items())
    )


def read_stored_records(lake, table):
    records = []
    for path in Path(lake.root, "bronze", table.name).rglob("part-*"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module", params=["packed", "folder"])
def delivery(request, spark, tmp_path_factory):
    if request.param == "packed":
        return make_packed_delivery(spark, FILES)
    return FolderDelivery(
        spark, write_files(tmp_path_factory.mktemp("landing zone"), FILES)
    )


def test_columns_are_mapped_by_header_per_file(delivery):
    null_year_rows = [(None, None, None, 7), (None, None, None, None)]
    assert_rows_equal(
        delivery.records(MUNICIPAL_RESULTS).select(*COMPARED_COLUMNS),
        EXPECTED_RECORDS + null_year_rows,
    )
    assert_rows_equal(delivery.records(tables.STATE_RESULTS), [])


def test_inventory_lists_found_extra_and_missing_files(delivery):
    inventory_df = delivery_checks.build_file_inventory(delivery)
    status_by_path = {
        path: "extra" if path.endswith("CSV") else "encontrado" for path in FILES
    }
    assert_rows_equal(
        inventory_df.dropna().select("caminho", "status", "tamanho_mb"),
        [
            (path, status_by_path[path], len(text.encode()) / 2**20)
            for path, text in FILES.items()
        ],
    )
    assert inventory_df.filter("status = 'faltando'").count() == 6


def test_header_drift_reports_missing_extra_and_reordered_columns(delivery):
    drift = {
        path: details
        for path, _, *details in collect_rows(
            delivery_checks.detect_header_drift(delivery)
        )
    }
    assert set(FILES) - set(drift) == {
        path
        for path in FILES
        if path.endswith(("empty/municipio.csv", "map.csv", "CSV"))
    }
    missing_columns, extra_columns, is_reordered = drift["extra/municipio.csv"]
    assert (
        missing_columns.startswith("id_municipio,media_portugues,")
        and extra_columns == "Nota.1"
        and not is_reordered
    )
    assert drift["São João+1/municipio.csv"][1:] == ["", True]


def test_type_inference_uses_all_values_from_readable_files(delivery):
    types_df = delivery_checks.infer_column_types(delivery).filter(
        "tabela != 'ibge_uf_map'"
    )
    assert_rows_equal(
        types_df,
        [
            ("municipio", YEAR, 3, 6, "texto", "2025"),
            ("municipio", MUNICIPALITY, 2, 3, "texto", ' 11,"x"'),
            ("municipio", "rede", 2, 4, "decimal", "2"),
            ("municipio", RATE, 2, 4, "texto", "61,5"),
            ("municipio", "Nota.1", 1, 1, "texto", "a, b"),
            ("uf", YEAR, 1, 0, "vazio", "N/A"),
            ("uf", "sigla_uf", 1, 0, "vazio", "N/A"),
        ],
    )


def test_ingest_stores_valid_records_and_quarantines_invalid_input(
    empty_lake, delivery
):
    summary = ingest.ingest(empty_lake, delivery)

    assert summary.status == "concluido_com_falhas"
    assert summary.written == {
        ("municipio", 2025): 3,
        ("municipio", 2026): 2,
        ("ibge_uf_map", None): 2,
    }
    quarantine_counts = {
        (item.table, item.status): item.quarantined
        for item in summary.outcomes
        if item.quarantined
    }
    assert quarantine_counts == {
        ("municipio", Status.WITHOUT_YEAR): 2,
        ("municipio", Status.FAILED): 2,
    }
    assert sum(item.status == Status.MISSING for item in summary.outcomes) == 6

    assert_rows_equal(
        empty_lake.bronze.newest(MUNICIPAL_RESULTS).select(*COMPARED_COLUMNS),
        EXPECTED_RECORDS,
    )
    assert_rows_equal(
        empty_lake.bronze.newest(tables.STATE_PREFIXES).drop(INGESTED_AT),
        [(11, "RO"), (12, None)],
    )
    assert_rows_equal(
        empty_lake.table(ingest.FAILED_FILES).read().select("caminho", "erro"),
        [
            ("wide/municipio.csv", TOO_MANY_FIELDS_ERROR),
            ("empty/municipio.csv", NO_HEADER_ERROR),
        ],
    )
    assert_rows_equal(
        empty_lake.table(ingest.UNDATED_RECORDS).read().select("caminho", "linha"),
        [("extra/municipio.csv", "NA,7,,"), ("extra/municipio.csv", "hoje,NaN,,")],
    )

    records = read_stored_records(empty_lake, MUNICIPAL_RESULTS)
    (other_fields,) = (
        json.loads(record[OTHER_FIELDS]) for record in records if record[OTHER_FIELDS]
    )
    assert other_fields == [
        {"nome": "Nota.1", "valor": "a, b"},
        {"nome": YEAR, "valor": "1999", "repetido": True},
    ]
    assert len({record[INGESTED_AT] for record in records}) == 1


def test_second_ingest_appends_snapshots_without_modifying_existing_files(
    spark, empty_lake
):
    ingest.ingest(
        empty_lake,
        make_packed_delivery(spark, {"uf.csv": "ano,sigla_uf\n2024,RO\n2025,RO"}),
    )
    initial_digests = get_file_digests(f"{empty_lake.root}/bronze")
    ingest.ingest(
        empty_lake, make_packed_delivery(spark, {"uf.csv": "sigla_uf,ano\nSP,2025"})
    )
    assert (
        initial_digests.items() < get_file_digests(f"{empty_lake.root}/bronze").items()
    )
    assert_rows_equal(
        empty_lake.bronze.newest(tables.STATE_RESULTS).select(YEAR, "sigla_uf"),
        [(2024, "RO"), (2025, "SP")],
    )


def test_audit_reports_zero_rows_for_failed_write(spark, empty_lake, monkeypatch):
    def append_or_fail(snapshots, table, df, original_append=SnapshotStore.append):
        if table is tables.STATE_RESULTS:
            raise OSError("made-up failure")
        original_append(snapshots, table, df)

    monkeypatch.setattr(SnapshotStore, "append", append_or_fail)
    ingest.ingest(
        empty_lake,
        make_packed_delivery(
            spark, dict.fromkeys(["uf.csv", "municipio.csv"], "ano\n2025")
        ),
    )
    audit_df = (
        empty_lake.table(ingest.INGEST_AUDIT)
        .read()
        .filter("status != 'ausente'")
        .drop("snapshot")
    )
    assert_rows_equal(
        audit_df, [("municipio", 2025, "gravado", 1), ("uf", None, "falha", 0)]
    )


@pytest.mark.parametrize("count", [1, 300])
def test_unknown_columns_round_trip_regardless_of_count(spark, empty_lake, count):
    fields = {f"c{i}": str(i) for i in range(count)} | {
        "ANO": "x",
        "": "y",
        "snapshot": " z",
    }
    ingest.ingest(
        empty_lake,
        make_packed_delivery(
            spark,
            {"uf.csv": f"ano,{','.join(fields)}\n2025,{','.join(fields.values())}"},
        ),
    )
    (record,) = read_stored_records(empty_lake, tables.STATE_RESULTS)
    assert {
        field["nome"]: field["valor"] for field in json.loads(record[OTHER_FIELDS])
    } == fields
    schema_evolution_lake = Lake(spark, empty_lake.root, keep_new_columns=True)
    assert (
        schema_evolution_lake.bronze.newest(tables.STATE_RESULTS).first()[NEW_COLUMNS]
        == fields
    )
    assert NEW_COLUMNS not in empty_lake.bronze.newest(tables.STATE_RESULTS).columns


def test_new_columns_propagate_to_gold_and_populate_target_for_new_year(
    spark, tmp_path, archive
):
    lake = Lake(spark, str(tmp_path / "lake"), archive, keep_new_columns=True)
    csv_text = f"ano,sigla_uf,fonte,{TARGET}_2031,fonte\n2031,RO,censo,88.5,second\n2032,RO,NA,1,second"
    for summary in run_batch(
        lake, make_packed_delivery(spark, {"meta_alfabetizacao_uf.csv": csv_text})
    ).values():
        summary.raise_errors()
    columns = ["fonte", f"{TARGET}_2031"]
    silver_df, gold_df = (
        new_columns.flatten_new_columns(
            lake.table(table).read().filter("sigla_uf = 'RO'"), columns
        )
        for table in (tables.SILVER_STATE_TARGETS, tables.GOLD_STATE_INDICATOR)
    )
    assert_rows_equal(
        silver_df.select(YEAR, *columns),
        [(2024, None, None), (2031, "censo", "88.5"), (2032, None, "1")],
    )
    assert_rows_equal(
        gold_df.select(YEAR, TARGET, *columns),
        [(2024, 65, None, None), (2031, 88.5, "censo", None), (2032, *[None] * 3)],
    )


@pytest.mark.usefixtures("any_size")
def test_file_with_multiple_splits_yields_each_record_once(spark, tmp_path):
    row_count = 2 * landing.LINES_PER_CHUNK + 1
    files = {
        "alunos.csv": "id_aluno,ano\n"
        + "\n".join(f"{i},2025" for i in range(row_count))
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        for delivery in (
            make_packed_delivery(spark, files),
            FolderDelivery(spark, write_files(tmp_path, files)),
        ):
            assert_rows_equal(
                delivery.records(tables.STUDENTS).select("id_aluno"),
                [[i] for i in range(row_count)],
            )


def test_delivery_profile_includes_all_findings(spark):
    report_df = delivery_profile.build_profile_report(
        make_packed_delivery(spark, FILES)
    )
    findings = {
        tuple(key): (numeric_value, text_value)
        for *key, numeric_value, text_value in collect_rows(report_df)
    }
    assert findings["inventario", None, "alunos.csv", "status"] == (None, "faltando")
    assert findings["falhas", "municipio", "wide/municipio.csv", "erro"] == (
        None,
        TOO_MANY_FIELDS_ERROR,
    )
    assert findings["cabecalhos", "municipio", "", "reordenados"] == (1, None)
    assert findings["tipos", "ibge_uf_map", "ibge_code", "tipo"] == (None, "inteiro")
    assert findings["dimensoes", "municipio", "", "linhas"] == (7, None)
    assert findings["nulos", "municipio", YEAR, "nulos"] == (2, None)
    assert findings["anos", "municipio", "2026", "linhas"] == (2, None)
    assert findings["estatisticas", "municipio", RATE, "p50"] == (61.5, None)
    assert findings["categorias", "municipio", "rede/3", "linhas"] == (3, None)
    assert findings["redes", "municipio", "4", "presente"] == (None, "false")
    assert findings["prefixos_desconhecidos", "municipio", "01", "linhas"] == (2, None)
    assert findings["cobertura_de_chaves", None, "municipio", "so_resultado"] == (
        2,
        None,
    )
