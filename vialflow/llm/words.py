"""Word tokenization on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vialflow.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The offset of the first word of each non-empty text."""
        return self.offsets[:-1][self.counts > 0]

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, fold_case: bool = True) -> TokenizedTexts:
    """Split each text into words, lowercasing A-Z if `fold_case`. Null texts count as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
