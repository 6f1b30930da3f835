"""Tokenization with the ``tokenizers`` library, and checksums of the resulting token IDs."""

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartilha.errors import MissingSettingError
from cartilha.llm.batches import to_list_array, lengths_to_offsets, flatten_list_array
from cartilha.llm.tokens.memo import TOKEN_IDS_TYPE, WordCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORDS_PER_TEXT = 256


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise MissingSettingError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return str(Path(directory, filename))


def broadcast_definition(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer JSON so executors don't need the file. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


class DocumentEncoder:
    """Tokenizes documents on executors without special tokens, truncation or padding, appending ``end_id`` to each."""

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._definition = broadcast_definition(spark, tokenizer_file)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text."""
        ids, offsets = flatten_list_array(
            _build_library_word_cache(self._definition.value).encode(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _build_library_word_cache(definition: str) -> WordCache:
    # Disable tokenizer parallelism, since Spark allocates one core to this worker.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> Iterator[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    splitter = tokenizer.pre_tokenizer
    preserves_bytes = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    if tokenizer.normalizer or not preserves_bytes:
        return WordCache(
            tokenizer, lambda words: pa.array(encode(words), TOKEN_IDS_TYPE)
        )

    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_lengths[token_id] = len(added_token.content.encode())

    def encode_concatenated(words: list[str]) -> pa.ListArray:
        """Concatenate words to reduce per-text overhead, then recover word boundaries from token byte lengths."""
        is_joinable = (word[0] == " " and word[1:2].isalpha() for word in words)
        starts = [
            i
            for i, joinable in enumerate(is_joinable)
            if i % _WORDS_PER_TEXT == 0 or not joinable
        ]
        texts = [
            "".join(words[start:end]) for start, end in pairwise([*starts, len(words)])
        ]
        ids = np.fromiter(chain.from_iterable(encode(texts)), np.int32)
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), word_offsets)
        )

    return WordCache(tokenizer, encode_concatenated)


def crc32_per_segment(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the unsigned CRC-32 of each segment of token IDs, serialized as little-endian uint32."""
    return pa.array(map(zlib.crc32, _iter_segments(ids, offsets)), pa.int64())


def sha256_per_segment(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the SHA-256 hex digest of each segment, serialized as in ``crc32_per_segment``."""
    return pa.array(
        [
            hashlib.sha256(segment).hexdigest()
            for segment in _iter_segments(ids, offsets)
        ],
        pa.string(),
    )


def _iter_segments(ids: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    ids_uint32 = ids.astype("<u4")
    return (ids_uint32[start:end] for start, end in pairwise(offsets.tolist()))
