"""Turn raw documents into packed training sequences: filter by quality, deduplicate, redact PII and pack.

Each stage consumes the output of the previous stage. ``sf_dir`` is the directory containing ``documents.parquet``
and ``labels.parquet``.

All stages process texts without truncation and return empty output for empty input. All but the last pass other
columns through, regardless of their names or nulls. Run as a script, it checkpoints every stage and can be resumed::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import settings
from cartilha.llm.classifiers.quality import QualityModel
from cartilha.llm.corpus import read_table
from cartilha.llm.exact_dedup import drop_duplicates
from cartilha.llm.jaccard.join import drop_near_duplicates
from cartilha.llm.packing.sequences import tokenize_and_chunk, assign_to_sequences
from cartilha.llm.pii.spans import PersonalDataFinder
from cartilha.llm.stages import run_stages, run_stages_with_checkpoints
from cartilha.llm.tokens.encoding import resolve_tokenizer_path
from cartilha.runtime.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows are kept or dropped together, with or without an id. Null
    text is scored as an empty string. The threshold is inclusive.
    """
    labels = settings.read_training_labels(spark, sf_dir, "quality")
    model = QualityModel.fit(read_table(spark, sf_dir, "documents"), labels)
    return model.keep_good(docs, settings.MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest id.

    Null and empty texts are treated as equal. Null ids rank lowest. On ties, such as duplicate rows, one row is kept.
    """
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id never match and are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` if present.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    redacted_df = PersonalDataFinder.fit(docs).redact(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null id each get their own position.
    ``doc_id`` is the only input column retained.
    """
    tokenizer_path = resolve_tokenizer_path(settings.BYTE_TOKENIZER)
    sequence_length = settings.SEQUENCE_LENGTH
    return assign_to_sequences(
        tokenize_and_chunk(
            docs, tokenizer_path, sequence_length, settings.PACKING_END_ID
        ),
        sequence_length,
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each output is written to the shared directory as Parquet and read back."""
    return run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run and checkpoint the stages missing from the output directory. Print each stage's receipt as a JSON line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="the folder for the results; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for receipt in run_stages_with_checkpoints(
        spark, STAGES, args.data_dir, args.output_dir
    ):
        print(json.dumps(asdict(receipt)))


if __name__ == "__main__":
    main()
