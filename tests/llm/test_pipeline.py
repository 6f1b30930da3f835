"""End-to-end tests for the corpus pipeline, using synthetic documents with low-quality text, duplicates and PII."""

import json
from collections import defaultdict

import pytest

import corpus_pipeline
from cartilha.llm.corpus import read_table
from cartilha.llm.settings import BYTE_TOKENIZER
from cartilha.runtime.scratch import materialize
from tests.builders import create_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    load_reference_tokenizer,
    needs_tokenizers,
    prose,
    write_tables,
)

pytestmark = needs_tokenizers


def decode_packed_texts(chunks_df):
    """Decode the packed chunks back into text, keyed by document ID."""
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    tokens_by_doc = defaultdict(list)
    for row in sorted(chunks_df.collect(), key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += row.token_ids
    return {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }


def test_pipeline_applies_all_stages(spark, tmp_path, capsys):
    clean_docs = {
        doc_id: prose(doc_id, 1_500 if doc_id == 9 else 200) for doc_id in range(60)
    }
    low_quality_docs = {
        doc_id: prose(doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(60, 100)
    }
    injected_docs = {
        100: clean_docs[1].capitalize(),
        101: f"{clean_docs[2]} with an ending",
        102: f"{prose(102, 200)} jo@example.com",
    }
    labels = [(doc_id, int(doc_id in clean_docs), 0) for doc_id in range(100)]
    data_dir = write_tables(
        tmp_path, (clean_docs | low_quality_docs | injected_docs).items(), labels
    )

    expected = {doc_id: text for doc_id, text in clean_docs.items() if doc_id != 1}
    expected |= {100: injected_docs[100], 102: f"{prose(102, 200)} <EMAIL>"}
    assert decode_packed_texts(corpus_pipeline.run(spark, data_dir)) == expected

    corpus_pipeline.main([data_dir, str(tmp_path / "output")])
    *filter_manifests, packing_manifest = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert [manifest["rows"] for manifest in filter_manifests] == [63, 62, 61, 61]
    assert (
        decode_packed_texts(
            spark.read.parquet(str(tmp_path / "output" / packing_manifest["folder"]))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("data_dir", "kept"),
    [("awkward_dir", {1, 2, 4, None, -5, 6, 7, 8, 2**62, 10}), ("empty_dir", set())],
    indirect=["data_dir"],
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, data_dir, kept):
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == kept


def test_filters_preserve_columns_with_conflicting_names(spark, awkward_dir):
    documents_df = input_df = read_table(spark, awkward_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, awkward_dir))
        assert documents_df.dtypes == input_df.dtypes
        assert {row[2:] for row in documents_df.collect()} == {CLASHING_COLUMNS}


def test_redaction_preserves_schema_and_updates_character_count(spark):
    documents_df = create_df(
        spark,
        "doc_id bigint, text string, n_chars bigint",
        [(1, "to a@b.example", 14), (2, None, None)],
    )
    redacted_df = corpus_pipeline.redact_personal_data(spark, documents_df, "")
    assert redacted_df.dtypes == documents_df.dtypes
    assert_rows_equal(redacted_df, [(1, "to <EMAIL>", 10), (2, None, None)])
