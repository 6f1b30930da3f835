"""Tests for the physical plan properties that determine whether a job scales to much larger inputs."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cartilha import tables
from cartilha.errors import MissingSettingError
from cartilha.operators.joins import HOT_KEY_SETTING, find_hot_keys
from cartilha.operators.reshape import last_per_key
from cartilha.operators.upsert import upsert
from cartilha.plans import gold, reports, scorecard, silver
from cartilha.plans.lookups import with_municipality_name
from cartilha.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    create_scratch_folder,
    scratch_scope,
)
from cartilha.runtime.sizing import SMALL_INPUT_BYTES_KEY, estimate_input_bytes
from cartilha.tables import MUNICIPALITY, Table
from tests.builders import LARGE_INPUT_CONF, get_file_digests, get_final_plan, settings

ROW_COUNT = 60_000

# Hot-key and partition size thresholds, scaled down to match the test data.
SCALED_DOWN_CONF = LARGE_INPUT_CONF | {
    HOT_KEY_SETTING: "2000",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one municipality accounts for a third of the rows."""
    with settings(spark, SCALED_DOWN_CONF):
        yield spark.range(ROW_COUNT, numPartitions=12).selectExpr(
            f"string(IF(id % 3 = 0, 0, id % 1000)) AS {MUNICIPALITY}",
            "md5(string(id)) AS payload",
            "0 AS version",
        )


@pytest.fixture
def names(spark):
    return spark.range(1_000).selectExpr(
        "string(id) AS codigo_municipio", "'name' AS nome_municipio"
    )


def get_max_rows_per_task(df):
    """Return the largest per-task row count, hashing all columns so that none is pruned from the shuffles."""
    task_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.xxhash64(*df.columns))
    )
    return max(task.rows for task in task_stats_df.collect())


def test_name_lookup_splits_hot_key_across_tasks(skewed, names):
    assert find_hot_keys(skewed, [MUNICIPALITY]) == [("0",)]
    assert get_max_rows_per_task(with_municipality_name(skewed, names)) < ROW_COUNT / 10


@pytest.mark.parametrize("key", [MUNICIPALITY, f"nullif({MUNICIPALITY}, '0')"])
def test_highly_compressible_duplicate_or_null_keys_are_split_across_tasks(
    skewed, names, key
):
    assert (
        get_max_rows_per_task(
            with_municipality_name(skewed.selectExpr(f"{key} AS {MUNICIPALITY}"), names)
        )
        < ROW_COUNT / 10
    )


def test_skew_below_hot_key_threshold_is_handled_by_aqe(spark, skewed, names):
    with settings(spark, {HOT_KEY_SETTING: str(ROW_COUNT)}):
        grouped_df = (
            with_municipality_name(skewed, names)
            .groupBy(MUNICIPALITY)
            .agg(F.max("payload"), F.max("nome_municipio"))
        )
    assert "skew=true" in get_final_plan(grouped_df)


def test_upsert_splits_hot_key_across_tasks(skewed, names):
    updates_df = names.selectExpr(f"codigo_municipio AS {MUNICIPALITY}", "1 AS version")
    assert (
        get_max_rows_per_task(
            upsert(skewed, updates_df, [MUNICIPALITY], ["version"], ["version"])
        )
        < ROW_COUNT / 10
    )


def test_upsert_shuffles_target_once_and_scans_only_keys_to_find_inserts(
    spark, skewed, names
):
    target_df = materialize(skewed)
    updates_df = names.selectExpr(f"codigo_municipio AS {MUNICIPALITY}", "1 AS version")
    plan = get_final_plan(
        upsert(target_df, updates_df, [MUNICIPALITY], ["version"], ["version"])
    )
    # Expect two full scans: one for the hot-key rows, which are not shuffled, and one for the remaining rows.
    assert sorted(
        "payload" in line for line in plan.splitlines() if "FileScan" in line
    ) == [False, True, True]
    assert len(re.findall("SortMergeJoin.*LeftOuter", plan)) == 1


def test_last_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = get_final_plan(last_per_key(skewed, [MUNICIPALITY], ["payload"]))
    assert "Window" not in plan and "partial_max" in plan.partition("Exchange")[2]


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    skewed, empty_lake
):
    stored_table = empty_lake.table(
        Table(
            "silver",
            "t",
            {"ano": "int", "uf": "string", "payload": "string"},
            ("ano", "uf"),
        )
    )
    stored_table.write(
        skewed.selectExpr("2024 AS ano", f"left({MUNICIPALITY}, 2) AS uf", "payload")
    )
    partition_dirs = [
        Path(file).parent.name for file in get_file_digests(stored_table.path)
    ]
    assert partition_dirs.count("uf=0") >= 6
    assert min(map(partition_dirs.count, set(partition_dirs))) == 1


def test_name_lookup_is_broadcast_only_within_size_threshold(spark, lake):
    students_df, names_df = lake.bronze.newest_of(
        [tables.STUDENTS, tables.MUNICIPALITY_NAMES]
    ).values()
    for threshold, expect_broadcast in [
        (estimate_input_bytes(names_df), True),
        (estimate_input_bytes(names_df) - 1, False),
    ]:
        with settings(
            spark,
            {
                SMALL_INPUT_BYTES_KEY: str(threshold),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            assert (
                "BroadcastHashJoin"
                in get_final_plan(with_municipality_name(students_df, names_df))
            ) == expect_broadcast


def test_name_lookup_is_not_broadcast_when_small_on_disk_but_large_in_memory(spark):
    df = spark.range(10).selectExpr(f"string(id) AS {MUNICIPALITY}")
    for name_length, expect_broadcast in [(5, True), (500, False)]:
        select_exprs = [
            "string(id) AS codigo_municipio",
            f"repeat('n', {name_length}) AS nome_municipio",
        ]
        names_df = materialize(spark.range(100_000).selectExpr(*select_exprs))
        assert estimate_input_bytes(names_df) < 1_000_000
        assert (
            "BroadcastHashJoin" in get_final_plan(with_municipality_name(df, names_df))
        ) == expect_broadcast


def test_top_n_report_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, lake
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            reports.get_worst_deficits(
                gold.derive(lake.bronze, tables.GOLD_MUNICIPAL_INDICATOR), 2024, 20
            )
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(f"EqualTo({tables.INGESTED_AT}," in scan for scan in scans)
    assert all("EqualTo(ano,2024)" in scan for scan in scans if "ano:int" in scan)
    assert "proporcao_aluno" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_on_year_and_state_prunes_partitions(lake):
    silver.rebuild(lake, [tables.SILVER_MUNICIPAL_RESULTS]).raise_errors()
    stored_table = lake.table(tables.SILVER_MUNICIPAL_RESULTS)
    for file in get_file_digests(stored_table.path):
        if not file.startswith("ano=2024/uf=SP"):
            Path(stored_table.path, file).write_text(
                "made-up damage that any read would trip over"
            )
    assert stored_table.read().where("ano = 2024 AND uf = 'SP'").count() == 2


def test_scorecard_plan_has_no_python_udf_cross_join_or_single_partition(spark, lake):
    with settings(spark, LARGE_INPUT_CONF):
        plan = get_final_plan(scorecard.derive(lake.bronze))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialization_uses_checkpoint_dir_and_context_manager_cleans_up(spark):
    retained_files = get_input_files(materialize(spark.range(3)))
    with materialized(spark.range(3)) as df:
        temp_files = get_input_files(df)
    assert all(
        file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
        for file in retained_files + temp_files
    )
    assert all(file.exists() for file in retained_files) and not any(
        file.exists() for file in temp_files
    )


def test_scratch_scope_cleans_up_only_its_own_dirs_even_on_failure(spark):
    def materialize_to_new_dir():
        return get_input_files(materialize(spark.range(3)))[0].parent

    unscoped_dir = materialize_to_new_dir()
    with scratch_scope():
        outer_dir = materialize_to_new_dir()
        with pytest.raises(InterruptedError), scratch_scope():
            inner_dir = materialize_to_new_dir()
            raise InterruptedError("made-up stop")
        assert outer_dir.exists() and not inner_dir.exists()
        second_outer_dir = materialize_to_new_dir()
    assert unscoped_dir.exists() and materialize_to_new_dir().exists()
    assert not outer_dir.exists() and not second_outer_dir.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
