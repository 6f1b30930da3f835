"""Tests for streaming upserts of Bronze events, checked against a sequential reference implementation."""

import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cartilha import tables
from cartilha.plans import events, silver
from cartilha.plans.events import Winner
from cartilha.streaming.model_tracking import EVALUATIONS, ModelTrackingJob
from cartilha.streaming.monitors import ActionLogJob, IngestMonitorJob, LiveDeficitJob
from cartilha.streaming.upsert import (
    ACTIONS,
    REJECTED_EVENTS,
    RateUpsert,
    ReloadingUpsert,
)
from cartilha.tables import (
    ARCHIVED_EVENTS,
    EVENT_RATE,
    EVENT_TIME,
    INGESTED_AT,
    MUNICIPALITY,
    ORIGIN,
    RATE,
    SCORE,
    YEAR,
)
from tests.builders import add_to_archive, get_file_digests, create_table_df
from tests.comparison import assert_rows_equal, collect_rows
from tests.example import (
    ALFA,
    BETA,
    DELTA,
    GAMA,
    LABELS,
    RESULT_COLUMNS,
    STATELESS,
    make_event,
    load,
    at_minute,
)

RESULTS = tables.SILVER_MUNICIPAL_RESULTS
COMPARED_COLUMNS = (YEAR, MUNICIPALITY, "rede", SCORE, RATE, ORIGIN)


@pytest.fixture
def results(lake):
    silver.rebuild(lake, [RESULTS]).raise_errors()
    return lake.table(RESULTS)


def generate_random_events(count=60):
    """Generate events with tied event and ingestion times, null rates and times, unknown keys, redeliveries and duplicates."""
    rng = random.Random(11)
    base_events = [
        make_event(
            f"e{i:02}",
            rng.choice([ALFA, ALFA, BETA, DELTA, STATELESS, None]),
            rng.choice([None, *range(1, 9)]),
            landed=rng.randrange(12),
            sent=rng.choice([None, *range(6)]),
            network=rng.choice([2, 3, 13, 9]),
            year=rng.choice([2024, 2024, 2026]),
        )
        for i in range(count)
    ]
    deliveries = [
        *base_events,
        *(event | {INGESTED_AT: at_minute(20)} for event in base_events[:4]),
        *base_events[4:8],
    ]
    return rng.sample(deliveries, len(deliveries))


def get_upsert_key(delivery):
    network_label = LABELS["rede"].get(delivery["rede"])
    is_valid = network_label and delivery[MUNICIPALITY] not in (STATELESS, None)
    return (delivery[YEAR], delivery[MUNICIPALITY], network_label) if is_valid else None


def arrival(delivery):
    return delivery[INGESTED_AT], delivery["evento_id"]


def sending(delivery):
    return (
        delivery[EVENT_TIME] or at_minute(-1),
        delivery["evento_id"],
        delivery[INGESTED_AT],
    )


def upsert_sequentially(rows, deliveries):
    """Upsert deliveries one at a time and return the resulting rows and the action for each delivery."""
    actions = {}
    for delivery in deliveries:
        key, new_values = get_upsert_key(delivery), (delivery[EVENT_RATE], "streaming")
        if not key:
            action = "rejeitado"
        elif any(row[:3] == key for row in rows):
            action, rows = "atualizado", [
                (*row[:4], *new_values) if row[:3] == key else row for row in rows
            ]
        else:
            action, rows = "criado", [*rows, (*key, None, *new_values)]
        actions.setdefault(arrival(delivery), action)
    return rows, actions


def drain(job, *batches):
    for batch in batches:
        add_to_archive(job.lake.archive.folder.path, ARCHIVED_EVENTS, batch)
    return job.drain(job.lake.archive.stream(ARCHIVED_EVENTS, files_per_batch=1))


def drain_with_restart(job, deliveries, monkeypatch):
    """Fail after micro-batch 1 is written but before Spark commits it to the checkpoint, then restart."""
    original_process = job.process
    midpoint = len(deliveries) // 2

    def process_then_fail(batch_df, batch_id):
        counts = original_process(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up stop")
        return counts

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(job, "process", process_then_fail)
        drain(job, deliveries[:midpoint], deliveries[midpoint:])
    drain(job)


@pytest.mark.parametrize(
    ("winner", "order"), [(Winner.LAST_ARRIVAL, arrival), (Winner.LAST_SENT, sending)]
)
def test_out_of_order_batches_match_sequential_upsert_across_restart(
    lake, results, monkeypatch, winner, order
):
    deliveries = generate_random_events()
    expected, _ = upsert_sequentially(
        collect_rows(results.read().select(*COMPARED_COLUMNS)),
        sorted(deliveries, key=order),
    )
    drain_with_restart(RateUpsert(lake, winner), deliveries, monkeypatch)
    assert_rows_equal(results.read().select(*COMPARED_COLUMNS), expected)
    assert lake.table(REJECTED_EVENTS).read().count() == sum(
        not get_upsert_key(delivery) for delivery in deliveries
    )


def test_upsert_reports_same_actions_across_restart(lake, results, monkeypatch):
    deliveries = sorted(
        {arrival(delivery): delivery for delivery in generate_random_events()}.values(),
        key=arrival,
    )
    initial_rows = collect_rows(results.read().select(*COMPARED_COLUMNS))
    _, actions = upsert_sequentially(initial_rows, deliveries)
    job = RateUpsert(lake)
    drain_with_restart(job, [*deliveries, deliveries[-1]], monkeypatch)

    actions_df = lake.table(ACTIONS).read()
    assert_rows_equal(
        actions_df.select(INGESTED_AT, "evento_id", "acao"),
        [(*key, action) for key, action in actions.items()],
    )
    assert results.read().count() - len(initial_rows) == list(actions.values()).count(
        "criado"
    )
    restart_counts = Counter(
        row.acao for row in actions_df.filter("lote >= 1").collect()
    )
    assert (job.counts["atualizado"], job.counts["criado"]) == (
        restart_counts["atualizado"],
        restart_counts["criado"],
    )


def test_file_is_read_after_restart_regardless_of_age(lake, results, archive):
    drain(RateUpsert(lake), [make_event("a", BETA, 1, landed=1)])
    add_to_archive(archive, ARCHIVED_EVENTS, [make_event("b", DELTA, 2, landed=2)])
    os.utime(
        max(Path(archive, "eventos.parquet").iterdir()),
        (time.time() - 90 * 86_400,) * 2,
    )
    report = drain(RateUpsert(lake))
    assert (report["status"], report["atualizado"], report["criado"]) == (
        "sucesso",
        0,
        1,
    )


def test_event_updates_all_grades_in_network_and_preserves_other_partitions(
    lake, results
):
    other_partition_digests = {
        path: digest
        for path, digest in get_file_digests(results.path).items()
        if "ano=2024/uf=RO" not in path
    }
    invalid_events = [
        make_event("b", STATELESS, 1, landed=1),
        make_event("c", GAMA, 1, landed=1, network=9),
    ]
    counts = drain(
        RateUpsert(lake), [make_event("a", ALFA, 90, landed=1), *invalid_events]
    )

    alfa_df = (
        results.read()
        .filter(f"{MUNICIPALITY} = '{ALFA}'")
        .select("rede", RATE, SCORE, ORIGIN)
    )
    assert_rows_equal(
        alfa_df,
        [
            ("Municipal", 90, 740, "streaming"),
            ("Municipal", 90, 730, "streaming"),
            ("Estadual", 55, 720, "batch"),
        ],
    )
    assert other_partition_digests.items() <= get_file_digests(results.path).items()
    rejected_df = lake.table(REJECTED_EVENTS).read().select("evento_id", "motivo")
    assert_rows_equal(
        rejected_df, [("b", "uf_desconhecida"), ("c", "rede_desconhecida")]
    )
    assert counts["rejected"] == 2


@pytest.mark.usefixtures("any_size")
def test_replay_restores_streamed_rates_and_is_idempotent(lake, results, archive):
    deliveries = generate_random_events()
    add_to_archive(archive, ARCHIVED_EVENTS, deliveries)
    expected, _ = upsert_sequentially(
        collect_rows(results.read().select(*COMPARED_COLUMNS)),
        sorted(deliveries, key=arrival),
    )

    previous_rates = {
        tuple(key): previous_rate
        for *key, _, _, previous_rate, _ in collect_rows(events.replay_events(lake))
    }
    assert previous_rates[2024, ALFA, "Municipal"] == 65
    assert_rows_equal(results.read().select(*COMPARED_COLUMNS), expected)

    first_replay_rows = collect_rows(results.read())
    events.replay_events(lake)
    assert_rows_equal(results.read(), first_replay_rows)


def test_reload_overwrites_earlier_events_only_for_reloaded_year(spark, lake):
    earlier_events = [
        make_event("a", ALFA, 1, landed=1),
        make_event("b", DELTA, 2, landed=2),
        make_event("c", BETA, 3, landed=3, year=2023),
    ]
    drain(
        ReloadingUpsert(lake),
        [
            *earlier_events,
            make_event("while the load was being stored", GAMA, 6, landed=11),
        ],
    )

    reload_rows = load(
        RESULT_COLUMNS,
        (2024, ALFA, 2, 3, 61, 741),
        (2024, BETA, 2, 3, 81, 742),
        stamp=at_minute(10),
    )
    lake.snapshots.append(
        tables.MUNICIPAL_RESULTS,
        create_table_df(spark, tables.MUNICIPAL_RESULTS, reload_rows),
    )
    drain(
        ReloadingUpsert(lake),
        [
            make_event("read late", ALFA, 4, landed=9),
            make_event("with the load", BETA, 5, landed=10),
        ],
    )
    drain(ReloadingUpsert(lake))

    assert_rows_equal(
        lake.table(RESULTS).read().select(YEAR, MUNICIPALITY, RATE, ORIGIN),
        [
            (2023, BETA, 3, "streaming"),
            (2024, ALFA, 61, "batch"),
            (2024, BETA, 5, "streaming"),
            (2024, GAMA, 6, "streaming"),
        ],
    )


def test_micro_batch_interleaves_loads_and_events_and_quarantines_invalid_events(
    lake, archive, monkeypatch
):
    add_to_archive(
        archive,
        tables.MUNICIPAL_RESULTS,
        load(RESULT_COLUMNS, (2024, ALFA, 2, 3, 61, 741), stamp=at_minute(10)),
    )
    streamed_counts_before_load = []
    original_merge_load = silver.merge_load

    def merge_load_spy(*args):
        streamed_counts_before_load.append(
            lake.table(RESULTS)
            .read(missing_ok=True)
            .filter(f"{ORIGIN} = 'streaming'")
            .count()
        )
        return original_merge_load(*args)

    monkeypatch.setattr(silver, "merge_load", merge_load_spy)
    earlier_events = [
        make_event("erased", DELTA, 1, landed=1),
        make_event("kept", BETA, 2, landed=2, year=2023),
        make_event("bad", None, 3, landed=3),
    ]
    report = drain(
        ReloadingUpsert(lake),
        [*earlier_events, make_event("later", GAMA, 4, landed=11)],
    )

    assert streamed_counts_before_load == [0, 2] and (
        report["loads"],
        report["rejected"],
    ) == (2, 1)
    assert_rows_equal(
        lake.table(RESULTS).read().select(YEAR, MUNICIPALITY, RATE),
        [(2023, BETA, 2), (2024, ALFA, 61), (2024, GAMA, 4)],
    )


def test_model_tracking_and_action_log_prune_unrelated_year_partitions(
    spark, lake, results
):
    tracking_job = ModelTrackingJob(lake)
    drain(tracking_job)
    other_year_df = create_table_df(
        spark,
        tables.MUNICIPAL_RESULTS,
        load(RESULT_COLUMNS, (2023, ALFA, 2, 3, 1, 1), stamp=at_minute(0)),
    )
    lake.snapshots.append(tables.MUNICIPAL_RESULTS, other_year_df)
    for file in Path(lake.root).glob("*/municipio/ano=2023/*/part-*"):
        file.write_text("made-up damage that any read would trip over")
    assert (
        drain(tracking_job, [make_event("a", ALFA, 1, landed=1, year=2025)])["criado"]
        == 1
    )
    assert drain(ActionLogJob(lake))["deliveries"] == 1


def test_action_log_records_first_arrival_of_new_key_as_insert(
    lake, results, monkeypatch
):
    deliveries = generate_random_events()
    job = ActionLogJob(lake)
    _, actions = upsert_sequentially(
        collect_rows(results.read().select(*COMPARED_COLUMNS)),
        sorted(deliveries, key=arrival),
    )
    drain_with_restart(job, deliveries, monkeypatch)
    assert set(actions.values()) == {"criado", "atualizado", "rejeitado"}
    actions_df = job.report().select(INGESTED_AT, "evento_id", "acao")
    assert_rows_equal(actions_df, [(*key, action) for key, action in actions.items()])


def test_ingest_monitor_counts_redeliveries_across_batches_and_keeps_late_events(
    lake, monkeypatch
):
    deliveries = [
        make_event("a", ALFA, 1, landed=60),
        make_event("next day", ALFA, 1, landed=14 * 60, sent=None),
        make_event("a", ALFA, 1, landed=61),
        make_event("old", ALFA, 1, landed=0, sent=-100_000),
    ]
    job = IngestMonitorJob(lake)
    drain_with_restart(job, deliveries, monkeypatch)
    assert_rows_equal(
        job.report(),
        [("2025-06-01", 2024, 3, 2, 2, 6_000_000), ("2025-06-02", 2024, 1, 1, 0, None)],
    )


def test_live_deficit_uses_latest_arrival_for_municipal_network(lake, monkeypatch):
    deliveries = [
        make_event("last", ALFA, 70, landed=5, network=13),
        make_event("no target", BETA, 50, landed=1),
        make_event("earlier", ALFA, 10, landed=4),
        make_event("state network", ALFA, 20, landed=6, network=2),
    ]
    job = LiveDeficitJob(lake)
    drain_with_restart(job, deliveries, monkeypatch)
    assert_rows_equal(
        job.report(),
        [(2024, ALFA, "RO", 70, 60, 66, 4), (2024, BETA, "RO", 50, None, None, None)],
    )


def test_model_is_evaluated_against_baseline_after_each_batch(spark, lake, monkeypatch):
    rates_2023 = {ALFA: 40, BETA: 50, GAMA: 70}
    rates_2024 = {ALFA: 45, BETA: 52, GAMA: 71}
    rates_by_year = {2023: rates_2023, 2024: rates_2024}
    rows = [
        (year, municipality, 2, 3, rate, None)
        for year, rates in rates_by_year.items()
        for municipality, rate in rates.items()
    ]
    reload_rows = load(RESULT_COLUMNS, *rows, stamp=at_minute(-1))
    lake.snapshots.append(
        tables.MUNICIPAL_RESULTS,
        create_table_df(spark, tables.MUNICIPAL_RESULTS, reload_rows),
    )
    silver.rebuild(lake, [RESULTS]).raise_errors()

    tracking_job = ModelTrackingJob(lake)
    drain_with_restart(
        tracking_job,
        [
            make_event("a", BETA, 90, landed=1),
            make_event("b", ALFA, 5, landed=2, year=2025),
        ],
        monkeypatch,
    )

    x = list(rates_2023.values())
    y = list((rates_2024 | {BETA: 90}).values())
    baseline_coeffs = np.polyfit(x, list(rates_2024.values()), 1)
    refit_coeffs = np.polyfit(x, y, 1)
    baseline_rmse, refit_rmse = (
        np.sqrt(np.mean((np.polyval(coeffs, x) - y) ** 2))
        for coeffs in (baseline_coeffs, refit_coeffs)
    )
    assert_rows_equal(
        tracking_job.report(),
        [
            (2024, 3, baseline_rmse, *refit_coeffs[::-1], refit_rmse),
            (2025, 1, *[None] * 4),
        ],
    )
    assert lake.table(EVALUATIONS).partitions() == [(-1,), (0,), (1,), (2,)]
