"""Word shingling and the Jaccard similarity threshold."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartilha.llm.batches import lengths_to_offsets, hash_strings, sorted_distinct

# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in ``words`` and the minimum Jaccard similarity, in ``percent``, for documents to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the percentage must lie between 1 and 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether this overlap and these set sizes meet the threshold. Exact for ints, arrays and columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles as sorted, distinct 64-bit hashes.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle length produces
        a single shingle, and a text with no words produces none.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded_tokens = tokens.flatten().dictionary_encode()
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        word_hashes = hash_strings(encoded_tokens.dictionary)[
            encoded_tokens.indices.to_numpy()[is_word]
        ]

        shingle_hashes = word_hashes.copy()
        for step in range(1, self.words):
            shingle_hashes ^= shingle_hashes >> 29
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes[:-step] += word_hashes[step:]

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= self.words:
                return shingle_hashes[start : end - self.words + 1]
            return np.array(
                [xxhash.xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                * (end > start),
                np.uint64,
            )

        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
        return [
            sorted_distinct(get_shingles(start, end).view(np.int64))
            for start, end in pairwise(offsets)
        ]
