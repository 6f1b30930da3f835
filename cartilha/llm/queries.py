"""Queries that run each operator over a full table, all with the signature ``(spark, data_dir)``.

Large outputs are summarised as counts and digests so that runs or implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import settings
from cartilha.llm.classifiers.quality import QualityModel
from cartilha.llm.classifiers.toxicity import ToxicityModel
from cartilha.llm.corpus import select_id_and_text, read_table
from cartilha.llm.exact_dedup import find_duplicate_groups, text_digest
from cartilha.llm.jaccard.join import JaccardJoin
from cartilha.llm.neighbours.search import BitIndex
from cartilha.llm.packing.sequences import tokenize_and_chunk, assign_to_sequences
from cartilha.llm.pii.rules import RULES
from cartilha.llm.pii.spans import PersonalDataFinder
from cartilha.llm.tokens import bpe
from cartilha.llm.tokens.encoding import resolve_tokenizer_path
from cartilha.llm.tokens.records import TokenRecords
from cartilha.runtime.scratch import create_scratch_folder


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token records, then read back each document's location and checksum."""
    scratch_folder = create_scratch_folder(spark, "records")
    records = TokenRecords(spark, scratch_folder.path)
    records.write(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(settings.BYTE_TOKENIZER),
        settings.RECORD_END_ID,
    )
    scratch_folder.remove_on_exit()
    return records.read(with_ids=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = _read_documents(spark, data_dir)
    documents_with_spans = PersonalDataFinder.fit(documents).find(documents)
    return documents_with_spans.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(
            serialize_spans(F.filter("spans", lambda span: span["by_rule"])), 256
        ).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    results = bpe.round_trip(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(settings.WORD_TOKENIZER),
    )
    return results.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out of training."""
    documents = _read_documents(spark, data_dir)
    model = ToxicityModel.fit(
        documents, settings.read_training_labels(spark, data_dir, "toxic")
    )
    return _select_predictions(model.score(documents), "toxic", settings.MIN_TOXICITY)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 0.8 Jaccard similarity on five-word shingles."""
    return JaccardJoin.of(_read_documents(spark, data_dir)).groups()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out of training."""
    documents = _read_documents(spark, data_dir)
    model = QualityModel.fit(
        documents, settings.read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(model.score(documents), "quality", settings.MIN_QUALITY)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, whether deduplication keeps it, and its text digest."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_sha256", text_digest(F.col("text"))
    )
    return find_duplicate_groups(documents, carry=["text_sha256"])


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    tokenizer_file = resolve_tokenizer_path(settings.BYTE_TOKENIZER)
    sequence_length = settings.SEQUENCE_LENGTH
    chunks = tokenize_and_chunk(
        _read_documents(spark, data_dir),
        tokenizer_file,
        sequence_length,
        settings.PACKING_END_ID,
        with_ids=False,
    )
    return assign_to_sequences(chunks, sequence_length)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % settings.QUERY_ID_STEP == 0)
    return BitIndex.build(vectors).search(queries, settings.NUM_NEIGHBOURS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, data_dir, "documents"))


def _select_predictions(scored: DataFrame, label: str, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        settings.is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
