"""Tests for ingesting staged JSON files into Bronze, quarantine and Gold. Malformed files are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartilha import tables
from cartilha.errors import MissingCheckpointError
from cartilha.plans import gold, silver
from cartilha.runtime.sizing import SMALL_INPUT_TASKS
from cartilha.sources.staging import parse_events
from cartilha.sources.staging_area import BackfillArea, SenderFolder
from cartilha.streaming import landing
from cartilha.streaming.landing import (
    REJECTED_FILES,
    EventLandingJob,
    EventValidationJob,
    StagingToGoldJob,
)
from cartilha.streaming.upsert import REJECTED_EVENTS, RateUpsert
from cartilha.tables import (
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    RATE,
    RATE_GAP,
    YEAR,
)
from tests.builders import (
    LARGE_INPUT_CONF,
    add_to_archive,
    get_file_digests,
    get_final_plan,
    settings,
    create_table_df,
    write_files,
)
from tests.comparison import assert_rows_equal
from tests.example import (
    ALFA,
    BETA,
    DELTA,
    FIRST_EVENT_AT,
    GAMA,
    STATELESS,
    make_event_json,
    at_minute,
)


@pytest.fixture
def staging(tmp_path):
    (tmp_path / "staging área").mkdir()
    return tmp_path / "staging área"


@pytest.fixture
def stage(empty_lake, staging):
    """Provide a helper that writes one staging file per payload and returns the staging area."""

    def stage_payloads(*payloads):
        start_index = len(list(staging.iterdir()))
        write_files(
            staging,
            {f"{i}.json": payload for i, payload in enumerate(payloads, start_index)},
        )
        return SenderFolder(empty_lake, str(staging))

    return stage_payloads


def read_landed_records(lake):
    files = Path(lake.root, "bronze", "eventos").rglob("part-*")
    records = [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    return [(record["evento_id"], record[EVENT_RATE]) for record in records]


def stop(*_):
    raise InterruptedError("made-up stop")


def test_landing_parses_fields_leniently_and_preserves_raw_payload(empty_lake, stage):
    payloads = [
        make_event_json(
            "quoted", int(ALFA), "61.5", ano="2024", rede="3", origem={"ano": 1}
        ),
        json.dumps(
            {"evento_id": "sparse", "ano": 2025, "rede": "três", EVENT_TIME: "ontem"},
            indent=2,
        ),
        make_event_json("", ALFA, 1),
        '{"evento_id": "cut',
        make_event_json({}, ALFA, 1),
        "",
    ]
    counts = EventLandingJob(empty_lake).consume(stage(*payloads))

    landed_df = empty_lake.event_log().read()
    assert_rows_equal(
        landed_df.select(
            YEAR, MUNICIPALITY, "rede", EVENT_RATE, EVENT_TIME, "conteudo"
        ),
        [
            (2024, ALFA, 3, 61.5, FIRST_EVENT_AT, payloads[0]),
            (2025, None, None, None, None, payloads[1]),
        ],
    )
    assert landed_df.dropna(subset=INGESTED_AT).count() == 2
    assert (counts["processed"], counts["failed"]) == (2, 4) and counts[
        "status"
    ] == "concluido_com_falhas"
    assert EventLandingJob(empty_lake).consume(stage()) == {"status": "sucesso"}


@pytest.mark.usefixtures("any_size")
def test_redelivery_replaces_earlier_record_on_write_across_restart(
    empty_lake, stage, monkeypatch
):
    job = EventLandingJob(empty_lake)
    initial_events = [("a", 1, 2024), ("b", 2, 2024), ("c", 3, 2025), ("a", 9, 2023)]
    job.consume(
        stage(
            *(
                make_event_json(event_id, ALFA, rate, ano=year)
                for event_id, rate, year in initial_events
            )
        )
    )
    other_year_digests = get_file_digests(f"{empty_lake.root}/bronze/eventos/ano=2023")

    staging_area = stage(
        make_event_json("a", ALFA, 4),
        make_event_json("a", ALFA, 5),
        make_event_json("c", ALFA, 6, ano=2025),
    )
    original_process = job.process
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(job, "process", lambda *args: stop(original_process(*args)))
        job.consume(staging_area)
    counts = job.consume(staging_area)

    assert (counts["new"], counts["redelivered"]) == (0, 2)
    assert_rows_equal(
        read_landed_records(empty_lake), [("a", 5), ("b", 2), ("c", 6), ("a", 9)]
    )
    assert (
        get_file_digests(f"{empty_lake.root}/bronze/eventos/ano=2023")
        == other_year_digests
    )
    assert "Exchange" not in get_final_plan(empty_lake.event_log().read())


def test_reused_file_name_is_processed_and_latest_arrival_is_kept(
    empty_lake, stage, staging
):
    job = EventLandingJob(empty_lake)
    file = staging / "0.json"
    job.consume(stage(make_event_json("a", ALFA, 1)))
    for rate, arrival_time in [(2, time.time()), (3, time.time() - 86_400)]:
        file.write_text(make_event_json("a", ALFA, rate))
        os.utime(file, (arrival_time, arrival_time))
        assert job.consume(stage())["processed"] == 1
        assert read_landed_records(empty_lake) == [("a", 2)]


def test_backfill_deletes_files_only_after_events_are_stored(
    spark, empty_lake, monkeypatch
):
    def deliver_event(object_id):
        row = {
            "id_objeto": object_id,
            "recebido_em": at_minute(object_id),
            "conteudo": make_event_json("a", ALFA, object_id),
        }
        backfill_area.deliver(create_table_df(spark, tables.STAGED_FILES, [row]))
        assert backfill_area.waiting() == ["entrega-0.parquet"]

    backfill_area = BackfillArea(empty_lake)
    job = EventLandingJob(empty_lake)
    deliver_event(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(job, "process", stop)
        job.consume(backfill_area)
    assert backfill_area.waiting() and job.consume(backfill_area)["processed"] == 1
    deliver_event(2)
    job.consume(backfill_area)
    assert backfill_area.waiting() == [] and read_landed_records(empty_lake) == [
        ("a", 2)
    ]


def test_running_stream_processes_newly_staged_files(empty_lake, stage):
    query = EventLandingJob(empty_lake).start(
        stage(make_event_json("a", ALFA, 1)).take_in(), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        stage(make_event_json("b", ALFA, 2)).take_in()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_landed_records(empty_lake), [("a", 1), ("b", 2)])


def test_missing_checkpoint_raises_instead_of_overwriting_bronze(
    empty_lake, stage, monkeypatch
):
    assert EventLandingJob(empty_lake).consume(stage()) == {"status": "sucesso"}
    EventLandingJob(empty_lake).consume(stage(make_event_json("a", ALFA, 1)))
    monkeypatch.setattr(EventLandingJob, "name", "another_checkpoint")
    with pytest.raises(MissingCheckpointError):
        EventLandingJob(empty_lake).consume(stage(make_event_json("b", ALFA, 2)))


def test_invalid_files_are_quarantined_with_first_matching_reason(lake, stage):
    reason_by_payload = {
        "": "json_invalido",
        f"[{make_event_json('array', ALFA, 1)}]": "json_invalido",
        make_event_json("no year", STATELESS, 1, ano=2024.5): "sem_chave",
        json.dumps(
            {"evento_id": "sparse", "ano": 2024, MUNICIPALITY: STATELESS}
        ): "campo_ausente",
        make_event_json("no id", None, "none", rede=9): "uf_desconhecida",
        make_event_json("no network", ALFA, "none", rede=None): "rede_desconhecida",
        make_event_json("words", ALFA, "sem dado"): "taxa_invalida",
        make_event_json("overflow", ALFA, "1e999"): "taxa_invalida",
        make_event_json("flag", ALFA, True): "taxa_invalida",
    }
    valid_payloads = [
        make_event_json("null", ALFA, None),
        make_event_json("high", ALFA, 120, timestamp_evento="ontem"),
    ]
    EventValidationJob(lake).consume(stage(*reason_by_payload, *valid_payloads))
    assert_rows_equal(
        lake.table(REJECTED_FILES).read().select("conteudo", "motivo"),
        reason_by_payload.items(),
    )


def test_landed_events_stream_into_silver_without_duplicate_rejects(lake, stage):
    silver.rebuild(lake, [tables.SILVER_MUNICIPAL_RESULTS]).raise_errors()
    initial_payloads = [
        make_event_json("a", BETA, 1),
        make_event_json("b", DELTA, 2),
        make_event_json("bad", STATELESS, 1),
    ]
    for payloads in (initial_payloads, [make_event_json("a", BETA, 3)]):
        EventLandingJob(lake).consume(stage(*payloads))
        RateUpsert(lake).drain(lake.event_log().stream())
    assert_rows_equal(
        lake.table(REJECTED_EVENTS).read().select("evento_id"), [("bad",)]
    )
    streamed_df = (
        lake.table(tables.SILVER_MUNICIPAL_RESULTS)
        .read()
        .filter("origem_ultimo_valor = 'streaming'")
    )
    assert_rows_equal(
        streamed_df.select(YEAR, MUNICIPALITY, RATE),
        [(2024, BETA, 3), (2024, DELTA, 2)],
    )


def test_old_file_in_hidden_folder_updates_only_its_gold_state_partitions(
    lake, stage, staging
):
    silver.rebuild(lake, gold.get_silver_inputs(tables.GOLD_MUNICIPAL)).raise_errors()
    gold.rebuild(lake, tables.GOLD_MUNICIPAL).raise_errors()
    StagingToGoldJob(lake).consume(stage(make_event_json("a", DELTA, 75)))
    initial_digests = get_file_digests(f"{lake.root}/gold")

    write_files(staging, {"_backfill/old.json": make_event_json("old", ALFA, 90)})
    os.utime(staging / "_backfill/old.json", (time.time() - 90 * 86_400,) * 2)
    StagingToGoldJob(lake).consume(stage())

    gaps_df = lake.table(tables.GOLD_MUNICIPAL_GAPS).read([2024])
    assert_rows_equal(
        gaps_df.select(MUNICIPALITY, f"{RATE}_municipal"),
        [(ALFA, 90), (BETA, 80), (DELTA, 75)],
    )
    changed_files = (
        initial_digests.items() ^ get_file_digests(f"{lake.root}/gold").items()
    )
    assert {str(Path(path).parent) for path, _ in changed_files} == {
        f"{table.name}/ano=2024/uf=RO" for table in tables.GOLD_MUNICIPAL
    }


def test_all_layers_recover_after_failure_between_silver_and_gold(
    lake, stage, monkeypatch
):
    silver.rebuild(lake, gold.get_silver_inputs(tables.GOLD_MUNICIPAL)).raise_errors()
    gold.rebuild(lake, tables.GOLD_MUNICIPAL).raise_errors()
    other_year_digests = {
        path: digest
        for path, digest in get_file_digests(lake.root).items()
        if "ano=2023" in path
    }
    staging_area = stage(
        make_event_json("a", ALFA, 90),
        make_event_json("b", DELTA, 75),
        make_event_json("c", BETA, None),
        "oops",
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(gold, "catch_up", stop)
        StagingToGoldJob(lake).consume(staging_area)
    StagingToGoldJob(lake).consume(staging_area)

    indicator_df, gaps_df = (
        lake.table(table).read([2024]) for table in tables.GOLD_MUNICIPAL
    )
    assert_rows_equal(
        gaps_df.select(MUNICIPALITY, f"{RATE}_municipal", RATE_GAP),
        [(ALFA, 90, 35), (DELTA, 75, None)],
    )
    assert_rows_equal(
        indicator_df.select(MUNICIPALITY, "nome_municipio", RATE),
        [(ALFA, "Alfa", 60), (GAMA, None, None), (DELTA, "Delta", 72)],
    )
    assert (lake.events().count(), lake.table(REJECTED_FILES).read().count()) == (3, 1)
    assert other_year_digests.items() <= get_file_digests(lake.root).items()


@pytest.mark.parametrize(
    ("limits", "tasks"),
    [({}, SMALL_INPUT_TASKS), (LARGE_INPUT_CONF, 1)],
    ids=["small", "large"],
)
def test_parsing_repartitions_only_small_batches_without_extra_log_files(
    lake, archive, monkeypatch, limits, tasks
):
    partition_counts = []

    def parse_events_spy(files_df):
        partition_counts.append(
            files_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return parse_events(files_df)

    monkeypatch.setattr(landing, "parse_events", parse_events_spy)
    payloads = [make_event_json(f"e{i}", ALFA, i) for i in range(30)] + [
        "no event"
    ] * 10
    rows = [
        {"id_objeto": i, "recebido_em": FIRST_EVENT_AT, "conteudo": payload}
        for i, payload in enumerate(payloads)
    ]
    add_to_archive(archive, tables.STAGED_FILES, rows)
    with settings(lake.spark, limits):
        counts = EventLandingJob(lake).drain(lake.archive.stream(tables.STAGED_FILES))

    assert partition_counts == [tasks]
    assert (counts["processed"], counts["failed"]) == (30, 10)
    assert [
        len(get_file_digests(lake.table(log).path))
        for log in EventLandingJob.batch_logs
    ] == [1, 1]
