"""Tests that incremental runs match a full rebuild, rewrite only affected partitions and isolate failures."""

import pytest

from cartilha import tables
from cartilha.errors import RunFailedError
from cartilha.lake import Lake
from cartilha.plans import events, gold, silver
from cartilha.plans.batch import run_catch_up
from cartilha.queries import layers
from cartilha.runs import Outcome, Status
from cartilha.sources.stored_table import StoredTable
from cartilha.tables import MUNICIPALITY, RATE, RATE_GAP, UPDATED_AT, YEAR
from tests.builders import add_to_archive, get_file_digests, create_table_df
from tests.comparison import assert_rows_equal
from tests.example import (
    ALFA,
    BETA,
    DELTA,
    LOADED_AT,
    RELOADED_AT,
    RESULT_COLUMNS,
    TARGET_COLUMNS,
    make_event,
    load,
    at_minute,
)


def deliver(lake, table, columns, *rows):
    lake.snapshots.append(
        table,
        create_table_df(lake.spark, table, load(columns, *rows, stamp=RELOADED_AT)),
    )


def get_changed_partitions(digests_before, digests_after):
    """Return the table path, including any year partition, of every added or removed file."""
    return {
        "/".join(path.split("/")[:-1][:3])
        for path in digests_before.keys() ^ digests_after.keys()
    }


def test_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, archive, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), archive, "refreshed_gold")
    silver.rebuild(lake).raise_errors()
    gold.rebuild(lake).raise_errors()
    deliver(
        lake,
        tables.MUNICIPAL_RESULTS,
        RESULT_COLUMNS,
        (2024, DELTA, 2, 3, 77, 760),
        (2025, ALFA, 2, 3, 68, 750),
    )
    deliver(
        lake, tables.NATIONAL_TARGETS, (YEAR, *TARGET_COLUMNS), (2025, 66, 60, 64, 90)
    )
    digests_before = get_file_digests(lake.root)

    changes = lake.bronze.changes_since(RELOADED_AT, tables.SOURCES)
    silver_run = silver.refresh(
        lake, [*changes, ("alunos", 2024), ("dicionario", None), *reversed(changes)]
    )
    gold_run = gold.refresh(lake, [*silver_run.written, ("alunos", 2024)])

    assert (silver_run.status, gold_run.status) == ("sucesso", "sucesso")
    assert silver_run.outcomes == [
        Outcome("municipio", 2024, Status.WRITTEN, rows=1),
        Outcome("municipio", 2025, Status.WRITTEN, rows=1),
        Outcome("meta_alfabetizacao_brasil", 2025, Status.WRITTEN, rows=1),
        Outcome("alunos", 2024, Status.IGNORED),
        Outcome("dicionario", None, Status.IGNORED),
    ]
    assert gold_run.outcomes[-1] == Outcome("alunos", 2024, Status.IGNORED)
    assert get_changed_partitions(digests_before, get_file_digests(lake.root)) == {
        "silver/municipio/ano=2024",
        "silver/municipio/ano=2025",
        "silver/meta_alfabetizacao_brasil",
        "quarantine/municipio_sem_uf/ano=2024",
        "gold/indicador_vs_meta_municipal/ano=2024",
        "gold/indicador_vs_meta_brasil",
        "gold/desigualdade_por_rede_municipio/ano=2024",
        "gold/desigualdade_por_rede_municipio/ano=2025",
    }
    for table, rebuilt_df in silver.derive_all(lake.bronze, tables.SILVER).items():
        assert_rows_equal(
            lake.table(table).read().drop(UPDATED_AT), rebuilt_df.drop(UPDATED_AT)
        )
    for table, rebuilt_df in gold.derive_all(lake.bronze, tables.GOLD).items():
        assert_rows_equal(
            lake.catalog.read(table).select(rebuilt_df.columns).drop(UPDATED_AT),
            rebuilt_df.drop(UPDATED_AT),
        )


def test_catch_up_builds_missing_partitions_then_only_stale_ones(lake):
    assert len(run_catch_up(lake)["silver"].written) == 8
    deliver(lake, tables.STATE_TARGETS, (YEAR, RATE), (2024, 61))
    runs = run_catch_up(lake)
    assert runs["silver"].written == {("meta_alfabetizacao_uf", 2024): 1}
    assert runs["gold"].written == {("indicador_vs_meta_uf", 2024): 1}


@pytest.fixture
def built(lake):
    for summary in run_catch_up(lake).values():
        summary.raise_errors()
    return lake


def merge_event(lake, rate):
    events_df = create_table_df(
        lake.spark, tables.ARCHIVED_EVENTS, [make_event("a", ALFA, rate, landed=1)]
    )
    events.merge_events(lake, events.resolve_events(events_df, lake.bronze))


def read_alfa_rate_gap(lake):
    return (
        lake.table(tables.GOLD_MUNICIPAL_GAPS)
        .read([2024])
        .filter(f"{MUNICIPALITY} = '{ALFA}'")
        .first()[RATE_GAP]
    )


def stop_in_mid_swap(stored, *_, **__):
    stored.spark.range(0).write.parquet(
        f"{stored.path}/ano=2024/uf=RO", mode="overwrite"
    )
    raise InterruptedError("made-up stop")


def test_gold_catch_up_propagates_loads_and_events_applied_only_to_silver(
    built, monkeypatch
):
    deliver(built, tables.STATE_TARGETS, (YEAR, RATE), (2024, 61))
    silver.refresh(built, [("meta_alfabetizacao_uf", 2024)]).raise_errors()
    merge_event(built, 90)

    with monkeypatch.context() as patch:
        failing_transform = gold.TABLE_TRANSFORMS[tables.GOLD_STATE_INDICATOR]._replace(
            build=lambda *_: 1 / 0
        )
        patch.setitem(
            gold.TABLE_TRANSFORMS, tables.GOLD_STATE_INDICATOR, failing_transform
        )
        run = run_catch_up(built)["gold"]
    assert [(failure.table, failure.year) for failure in run.failures] == [
        ("indicador_vs_meta_uf", 2024)
    ]
    assert (
        set(run.written) == {(table.name, 2024) for table in tables.GOLD_MUNICIPAL}
        and read_alfa_rate_gap(built) == 35
    )

    assert gold.catch_up(built).written == {("indicador_vs_meta_uf", 2024): 1}
    assert gold.catch_up(built).outcomes == []


def test_interrupted_upsert_blocks_gold_until_catch_up_completes_it(built, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", stop_in_mid_swap)
        merge_event(built, 90)
    with pytest.raises(RunFailedError, match="being rewritten"):
        gold.rebuild(built, [tables.GOLD_MUNICIPAL_GAPS]).raise_errors()
    assert read_alfa_rate_gap(built) == 10
    assert (
        run_catch_up(built)["gold"].status == "sucesso"
        and read_alfa_rate_gap(built) == 35
    )


def test_interrupted_partition_overwrite_blocks_gold_until_catch_up_retries_it(
    built, monkeypatch
):
    def interrupt_silver_publish(stored, *args, original_publish=StoredTable._publish):
        return (
            stop_in_mid_swap if stored.table.layer == "silver" else original_publish
        )(stored, *args)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_publish", interrupt_silver_publish)
        assert silver.refresh(built, [("municipio", 2024)]).failures
    with pytest.raises(RunFailedError, match="not finished replacing"):
        gold.catch_up(built).raise_errors()
    assert (
        run_catch_up(built)["silver"].written == {("municipio", 2024): 6}
        and read_alfa_rate_gap(built) == 10
    )


def test_change_without_year_refreshes_all_years(lake):
    changes = [("meta_alfabetizacao_brasil", None)]
    silver.refresh(lake, changes).raise_errors()
    assert gold.refresh(lake, changes).written == {
        ("indicador_vs_meta_brasil", year): 1 for year in (2023, 2024)
    }


def test_failed_year_does_not_block_other_years_or_tables(lake):
    run = silver.refresh(lake, [("municipio", 2024), ("municipio", 2030), ("uf", 2024)])

    assert run.status == "concluido_com_falhas"
    assert [(failure.table, failure.year) for failure in run.failures] == [
        ("municipio", 2030)
    ]
    assert (
        Outcome("municipio", 2024, Status.WRITTEN, rows=6, quarantined=1)
        in run.outcomes
    )
    assert run.written["uf", 2024] == 4
    with pytest.raises(RunFailedError, match="no snapshot"):
        run.raise_errors()


def test_missing_lookup_fails_only_dependent_tables(empty_lake):
    deliver(empty_lake, tables.STATE_RESULTS, (YEAR, RATE), (2024, 60))
    deliver(empty_lake, tables.STATE_TARGETS, (YEAR, RATE), (2024, 61))
    run = silver.rebuild(
        empty_lake, [tables.SILVER_STATE_RESULTS, tables.SILVER_STATE_TARGETS]
    )
    assert [failure.error for failure in run.failures] == [
        "Bronze has no table dicionario"
    ]

    run = gold.rebuild(
        empty_lake, [tables.GOLD_STATE_INDICATOR, tables.GOLD_STATE_GAPS]
    )
    assert run.written == {("indicador_vs_meta_uf", 2024): 1}
    assert [failure.table for failure in run.failures] == ["desigualdade_por_rede_uf"]


def test_point_in_time_reads_ignore_later_loads(lake):
    def derive_indicator(bronze):
        return gold.derive(bronze, tables.GOLD_MUNICIPAL_INDICATOR).drop(UPDATED_AT)

    original_df = derive_indicator(lake.bronze)
    deliver(
        lake,
        tables.MUNICIPAL_TARGETS,
        (YEAR, MUNICIPALITY, RATE),
        (2024, ALFA, 1),
        (2025, ALFA, 2),
    )
    deliver(lake, tables.STATE_PREFIXES, ("ibge_code", "uf"), (11, "AC"))
    assert_rows_equal(derive_indicator(lake.bronze.as_of(RELOADED_AT)), original_df)
    assert_rows_equal(
        derive_indicator(lake.bronze).select(YEAR, "uf", RATE),
        [(2023, "AC", 58), (2024, "AC", 1), (2025, "AC", 2)],
    )


def test_national_loads_are_merged_in_order_and_overwrite_matching_years(
    spark, archive, monkeypatch
):
    add_to_archive(
        archive,
        tables.NATIONAL_TARGETS,
        load((YEAR, RATE), (2024, 61), (2025, 66), stamp=RELOADED_AT),
    )
    rates_after_each_merge = []
    original_merge_load = silver.merge_load

    def merge_load_spy(lake, *args):
        summary = original_merge_load(lake, *args)
        rates_after_each_merge.append(
            dict(
                lake.table(tables.SILVER_NATIONAL_TARGETS)
                .read()
                .select(YEAR, RATE)
                .collect()
            )
        )
        return summary

    monkeypatch.setattr(silver, "merge_load", merge_load_spy)
    layers.silver_national_targets(spark, archive)
    assert rates_after_each_merge == [
        {2023: 56, 2024: 59},
        {2023: 56, 2024: 61, 2025: 66},
    ]


def test_rate_history_starts_new_period_only_on_change(spark, archive):
    reloaded_rows = load(
        RESULT_COLUMNS,
        (2024, ALFA, 2, 3, 70, 1),
        (2024, ALFA, 2, 2, 55, 1),
        stamp=at_minute(200),
    )
    add_to_archive(archive, tables.MUNICIPAL_RESULTS, reloaded_rows)
    event_rows = [
        make_event("a", ALFA, 90, landed=1),
        make_event("a", ALFA, 90, landed=100),
        make_event("b", BETA, None, landed=200),
    ]
    add_to_archive(
        archive,
        tables.ARCHIVED_EVENTS,
        [*event_rows, make_event("c", DELTA, 5, landed=2)],
    )
    assert_rows_equal(
        layers.silver_rate_history(spark, archive)
        .filter("ano = 2024 AND rede IN ('Municipal', 'Estadual')")
        .drop(YEAR),
        [
            (ALFA, "Estadual", LOADED_AT, None, 55, "batch"),
            (ALFA, "Municipal", LOADED_AT, at_minute(1), 70, "batch"),
            (ALFA, "Municipal", at_minute(1), at_minute(200), 90, "streaming"),
            (ALFA, "Municipal", at_minute(200), None, 70, "batch"),
            (BETA, "Municipal", LOADED_AT, at_minute(200), 80, "batch"),
            (BETA, "Municipal", at_minute(200), None, None, "streaming"),
            (DELTA, "Municipal", at_minute(2), at_minute(200), 5, "streaming"),
        ],
    )
