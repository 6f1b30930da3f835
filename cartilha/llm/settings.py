"""Production settings shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.classifiers.training import in_fold
from cartilha.llm.corpus import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

RECORD_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_LENGTH = 2_048

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

# Maps each label to (number of folds, index of the fold held out of training).
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}

NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100


def is_held_out(label: str) -> Column:
    """Return whether a document is held out to evaluate this label's classifier."""
    return in_fold(*HELD_OUT_FOLDS[label])


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` from the ``labels`` table, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )
