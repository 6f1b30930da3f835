"""Test byte-pair encoding against the ``tokenizers`` library and a linear-scan reference implementation."""

import hashlib
import json
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models

from cartilha.llm import queries
from cartilha.llm.batches import lengths_to_offsets
from cartilha.llm.settings import BYTE_TOKENIZER, WORD_TOKENIZER
from cartilha.llm.tokens import bpe, memo
from cartilha.llm.tokens.encoding import resolve_tokenizer_path
from cartilha.llm.tokens.memo import TOKEN_IDS_TYPE, WordCache
from cartilha.llm.tokens.merge_trees import (
    MIN_VECTORIZED_TREES,
    MergeTable,
    merge_words,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_uint32,
    create_corpus_df,
    load_reference_tokenizer,
    needs_tokenizers,
    prose,
    read_document_texts,
)

pytestmark = needs_tokenizers

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2028",
    "\u3000",
    "'s",
    "'",
    "the",
    "Σ",
    "\u0301",
    "1",
    ".",
    "<",
    "<|endoftext|>",
]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=4), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def codec(request):
    tokenizer = load_reference_tokenizer(request.param)
    config = json.loads(Path(resolve_tokenizer_path(request.param)).read_bytes())
    return (
        tokenizer,
        WordCache(tokenizer, bpe.Encoder(config, tokenizer).encode),
        bpe.Decoder(config),
    )


def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, data_dir):
    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in read_document_texts(data_dir):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            pack_uint32(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)


def test_byte_level_tokenizer_round_trip_is_lossless(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(create_corpus_df(spark, EDGE_CASE_ROWS), tokenizer_path),
        tokenizer_path,
    )
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded", "row"),
        [(doc_id, text or "", "row") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(64, NULL, -1, 999999, 65)) AS t(token_ids)"
    )
    assert_rows_equal(
        bpe.decode(ids_df, resolve_tokenizer_path(BYTE_TOKENIZER)).select("decoded"),
        [("",), ("ab",)],
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(strategies.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer_on_arbitrary_text(codec, texts):
    tokenizer, encoder, decoder = codec
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    strategies.permutations(list(product(["a", "b", "aa", "ab", "ba"], repeat=2))),
    strategies.lists(strategies.text("ab", max_size=40), min_size=1, max_size=6),
    strategies.sampled_from([1, MIN_VECTORIZED_TREES // 2, MIN_VECTORIZED_TREES]),
)
def test_scalar_and_vectorized_merges_pick_leftmost_lowest_rank_pair(
    merges, distinct_words, num_copies
):
    def merge_by_linear_scan(word):
        symbols = list(word)
        while candidates := [
            (merges.index(pair), pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols

    words = distinct_words * num_copies
    vocab = sorted({"a", "b", *map("".join, merges)})
    merge_table = MergeTable(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    char_ids = np.array([vocab.index(char) for char in "".join(words)], int)
    ids, offsets = merge_words(
        char_ids, lengths_to_offsets([len(word) for word in words]), merge_table
    )
    assert [
        [vocab[token_id] for token_id in ids[start:end]]
        for start, end in pairwise(offsets)
    ] == list(map(merge_by_linear_scan, words))


def test_full_cache_evicts_words_without_changing_results(codec, monkeypatch):
    monkeypatch.setattr(memo, "CAPACITY", 50)
    tokenizer, encoder, _ = codec
    for text in (prose(seed, 80) for seed in range(5)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]
        assert len(encoder._words) <= 50


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    encoder = WordCache(
        tokenizer,
        lambda texts: pa.array(
            [encoding.ids for encoding in tokenizer.encode_batch(texts)], TOKEN_IDS_TYPE
        ),
    )
    assert encoder.encode(pa.array(["e e"])).to_pylist() == [[2, 0]]


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(create_corpus_df(spark, []), str(tmp_path / "random.json"))
