"""Tests for resuming a pipeline from stage checkpoints and cleaning up its scratch directories."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartilha.llm.stages import run_stages, run_stages_with_checkpoints
from cartilha.runtime.filesystem import Folder
from cartilha.runtime.scratch import CHECKPOINT_DIR_KEY, materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_tables


class Pipeline:
    """Test pipeline that applies two filters to documents 0 to 5 and records which stages each run computes."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = folder / "output [1]"
        self.deliver(range(6))
        self._shared = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
        self._foreign = set(self._shared.glob("*"))

    def deliver(self, doc_ids, labels=()):
        write_tables(self.folder, [(doc_id, "text") for doc_id in doc_ids], labels)

    def run(self, second_condition="doc_id > 0"):
        return run_stages_with_checkpoints(
            self.spark,
            self.stages(second_condition),
            str(self.folder),
            str(self.output),
        )

    def stages(self, second_condition="doc_id > 0"):
        self.computed = []
        return [
            self._filter("even", "doc_id % 2 = 0"),
            self._filter("positive", second_condition),
        ]

    def scratch(self):
        """Return the labels of this pipeline's scratch directories under the shared checkpoint directory."""
        return sorted(
            path.name.partition("-")[0]
            for path in set(self._shared.glob("*")) - self._foreign
        )

    def _filter(self, name, condition):
        def stage(spark, documents_df, data_dir):
            self.computed.append(name)
            return materialize(documents_df).filter(F.expr(condition))

        return name, stage


@pytest.fixture
def pipeline(spark, tmp_path):
    return Pipeline(spark, tmp_path)


def test_run_retains_only_latest_output_between_stages(spark, pipeline):
    def check_scratch(spark, documents_df, data_dir):
        assert pipeline.scratch() == ["positive"]
        return documents_df

    result_df = run_stages(
        spark, [*pipeline.stages(), ("last", check_scratch)], str(pipeline.folder)
    )
    assert pipeline.scratch() == ["last"]
    assert_rows_equal(result_df.select("doc_id"), [(2,), (4,)])


def test_failed_and_checkpointed_runs_clean_up_scratch_directories(spark, pipeline):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            pipeline.stages("assert_true(doc_id < 4, 'stopped') IS NULL"),
            str(pipeline.folder),
        )
    assert [manifest.rows for manifest in pipeline.run()] == [3, 2]
    assert pipeline.scratch() == []


def test_failed_run_resumes_after_last_completed_stage(pipeline):
    with pytest.raises(PySparkException, match="stopped"):
        pipeline.run("assert_true(doc_id < 4, 'stopped') IS NULL")
    manifests = pipeline.run()
    assert pipeline.computed == ["positive"]
    assert_rows_equal(
        [(manifest.stage, manifest.rows) for manifest in manifests],
        [("even", 3), ("positive", 2)],
    )
    assert pipeline.run() == manifests and pipeline.computed == []


@pytest.mark.parametrize(
    ("doc_ids", "labels", "rows"),
    [(range(9), [], [5, 4]), (range(6), [(1, 1, 0)], [3, 2]), ([], [], [0, 0])],
)
def test_changed_input_reruns_all_stages_and_preserves_previous_outputs(
    pipeline, doc_ids, labels, rows
):
    previous_manifests = pipeline.run()
    pipeline.deliver(doc_ids, labels)
    assert [manifest.rows for manifest in pipeline.run()] == rows
    assert pipeline.computed == ["even", "positive"]
    assert all(
        (pipeline.output / manifest.folder).exists() for manifest in previous_manifests
    )


def test_truncated_manifest_reruns_its_stage_and_downstream_stages(pipeline):
    pipeline.run()
    Folder(pipeline.spark, str(pipeline.output)).create(
        "even.json", b'{"stage": "ev', overwrite=True
    )
    pipeline.run()
    assert pipeline.computed == ["even", "positive"]
