"""Word-level cache that avoids re-tokenizing repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartilha.llm.batches import to_list_array, lengths_to_offsets

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Maximum number of cached words per worker, at about 40 bytes each.
CAPACITY = 1 << 19

# Batch size for encoding cache misses, whose intermediate representations are much larger than their token IDs.
_WORDS_PER_CALL = 1 << 13

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_PROBE_TEXT = "Of the  people's 12 345\u00a0 words,\n in ΟΔΟΣ \u0301e ... 're 語 x"


class WordCache:
    """Encodes texts by splitting them before spaces and looking up each word's cached token IDs.

    This is exact for tokenizers whose tokens never span a word boundary. Splitting is disabled for other
    tokenizers.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[list[str]], pa.ListArray]
    ):
        self._encode = encode
        self._starts_word = _build_word_start_mask(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        expected_ids = encode([_PROBE_TEXT])
        if not self.encode(pa.array([_PROBE_TEXT])).equals(expected_ids):
            self._starts_word[:] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. ``texts`` must not contain nulls."""
        words, text_offsets = self._cut(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        # Probing the batch's words with the cached words needs a much smaller hash table than the reverse.
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        new_ids = [
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        self._make_room(cache_indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words over a shared buffer. Return the words and each text's offsets into them."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts))
        buffer = pc.binary_join(to_list_array(texts, np.array([0, len(texts)])), "")[
            0
        ].as_buffer()
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), buffer
        ), np.searchsorted(splits, text_offsets)

    def _make_room(self, used_indices: np.ndarray) -> None:
        """When full, evict down to at most 75% of capacity.

        Words in the current batch are retained first, then the oldest entries, which tend to be the most frequent.
        """
        if len(self._words) > CAPACITY or self._words.nbytes > 32 * CAPACITY:
            is_unused = np.ones(len(self._words), bool)
            is_unused[used_indices] = False
            order = np.argsort(is_unused, kind="stable")[: CAPACITY * 3 // 4]
            retained = order[
                np.cumsum(pc.binary_length(self._words).to_numpy()[order])
                <= 16 * CAPACITY
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space is guaranteed to start a word."""
    mask = np.ones(256, bool)
    mask[_WHITESPACE_LEAD_BYTES] = False
    for added_token in tokenizer.get_added_tokens_decoder().values():
        mask[added_token.content.encode()[0]] = False
        if " " in added_token.content or added_token.rstrip:
            mask[:] = False
    return mask
