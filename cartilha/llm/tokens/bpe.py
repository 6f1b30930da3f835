"""Byte-pair encoding (BPE) and decoding of full documents, using a ``tokenizer.json`` definition.

This module implements special tokens, merges and decoding. Normalisation and pre-tokenization are delegated to the
components declared in the file, so they use the same Unicode tables that the vocabulary was built with.

Encoding and decoding work row by row without a shuffle, so ids and all other columns pass through unchanged,
including nulls and duplicates.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartilha.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    make_sliced_udf,
)
from cartilha.llm.columns import text_or_empty
from cartilha.llm.tokens.encoding import sha256_per_segment, broadcast_definition
from cartilha.llm.tokens.memo import WordCache
from cartilha.llm.tokens.merge_trees import NO_SYMBOL, MergeTable, merge_words

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a ``token_ids`` column. Null or empty text yields no tokens. Special tokens in the text map to their own ids."""
    definition = _validate_and_broadcast_definition(
        documents.sparkSession, tokenizer_file
    )
    encode_udf = make_sliced_udf(
        documents.sparkSession,
        lambda texts: _build_word_cache(definition.value).encode(texts),
        "array<int>",
    )
    return documents.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null and unknown ids are skipped."""
    definition = _validate_and_broadcast_definition(
        sequences.sparkSession, tokenizer_file
    )
    decode_udf = make_sliced_udf(
        sequences.sparkSession,
        lambda ids: _build_decoder(definition.value).decode(ids),
        "string",
    )
    return sequences.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in a single UDF, returning ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded``.

    This avoids transferring the token ids, which are larger than the text, to the JVM and back.
    """
    definition = _validate_and_broadcast_definition(
        documents.sparkSession, tokenizer_file
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _build_word_cache(definition.value).encode(texts)
        digests = sha256_per_segment(*flatten_list_array(ids))
        decoded = _build_decoder(definition.value).decode(ids)
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": digests,
            "decoded": decoded,
        }
        return pa.record_batch(columns).to_struct_array()

    round_trip_udf = make_sliced_udf(
        documents.sparkSession,
        encode_and_decode,
        "n_tokens long, ids_sha256 string, decoded string",
    )
    return documents.select(
        "doc_id", round_trip_udf(text_or_empty()).alias("trip")
    ).select("doc_id", "trip.*")


class Encoder:
    """Encodes a batch of texts within one task."""

    def __init__(self, definition: dict, tokenizer: Tokenizer):
        model = definition["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(model["vocab"], merges)
        self._inner_symbols = _build_code_point_lookup(model["vocab"], "")
        self._final_symbols = _build_code_point_lookup(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._split_at_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_into_words = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        words = []
        special_ids_by_index = {}
        text_offsets = [0]
        for text in texts:
            for position, part in enumerate(self._split_at_specials(text)):
                if position % 2:
                    special_ids_by_index[len(words)] = self._special_ids[part]
                    words.append(part[0])
                elif part:
                    words += [
                        word
                        for word, _ in self._split_into_words(self._normalize(part))
                    ]
            text_offsets.append(len(words))

        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_symbols.take(code_points, mode="clip")
        last_char_indices = word_offsets[1:] - 1
        symbols[last_char_indices] = self._final_symbols.take(
            code_points[last_char_indices], mode="clip"
        )
        # Treat each special token as a single-symbol word so that it is never merged.
        symbols[word_offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        is_known = symbols != NO_SYMBOL
        ids, word_offsets = merge_words(
            symbols[is_known], lengths_to_offsets(is_known)[word_offsets], self._merges
        )
        return to_list_array(ids.astype(np.int32), word_offsets[text_offsets])


class Decoder:
    """Decodes a batch of token id lists within one task. If the file declares no decoder, tokens are joined by spaces."""

    def __init__(self, definition: dict):
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._is_byte_level = definition["decoder"] is not None
        to_bytes = _decode_byte_level_token if self._is_byte_level else str.encode
        self._contents = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._ids = np.array(list(id_to_token))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        ids, offsets = flatten_list_array(id_lists)
        is_known = np.isin(ids, self._ids)
        token_bytes = to_list_array(
            self._contents.take(ids[is_known].astype(np.int32)),
            lengths_to_offsets(is_known)[offsets],
        )
        joined = pc.binary_join(token_bytes, b"" if self._is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _build_word_cache(definition: str) -> WordCache:
    tokenizer = Tokenizer.from_str(definition)
    return WordCache(tokenizer, Encoder(json.loads(definition), tokenizer).encode)


@lru_cache(maxsize=1)
def _build_decoder(definition: str) -> Decoder:
    return Decoder(json.loads(definition))


def _validate_and_broadcast_definition(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    broadcast = broadcast_definition(spark, tokenizer_file)
    definition = json.loads(broadcast.value)
    model = definition["model"]
    decoder = definition["decoder"]
    if (
        model["type"] != "BPE"
        or not definition["pre_tokenizer"]
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError(
            "expected a BPE model with a pre-tokenizer, and a byte-level decoder or none"
        )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        name
        for token in definition["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
    return broadcast


def _build_code_point_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map code points to the ids of single-character tokens with ``suffix``. The last entry covers all higher code points."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    symbols = np.full(max(ids, default=0) + 2, NO_SYMBOL)
    symbols[list(ids)] = list(ids.values())
    return symbols


@lru_cache(maxsize=1)
def _byte_level_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping for byte-level BPE.

    Visible Latin-1 characters map to their own byte. Characters from U+0100 onward map to the remaining bytes in order.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


def _decode_byte_level_token(token: str) -> bytes:
    alphabet = _byte_level_alphabet()
    return (
        bytes(alphabet[char] for char in token)
        if set(token) <= alphabet.keys()
        else token.encode()
    )
