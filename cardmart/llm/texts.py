"""Vectorized word tokenization and Arrow UDF helpers for batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.llm.arrays import bounded_slices, from_bytes, to_bytes

SLICE_BYTES = 4 << 20
SPACE = 0x20


class Words(NamedTuple):
    """A tokenized batch of texts. Each word is ASCII-lowercased and followed by exactly one space."""

    data: np.ndarray
    word_offsets: np.ndarray
    """The byte offset of each word in `data`."""
    text_offsets: np.ndarray
    """The index of each text's first word."""

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the distinct words in order of first appearance."""
        encoded = pc.dictionary_encode(from_bytes(self.data, self.word_offsets))
        return encoded.indices.to_numpy(), encoded.dictionary


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def add_prefix_and_suffix(
    values: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each value in `prefix` and `suffix` and return the bytes and offsets. Nulls are treated as empty."""
    head, tail, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    binary_values = values.cast(pa.large_binary())
    return to_bytes(
        pc.binary_join_element_wise(
            head, binary_values, tail, separator, null_handling="replace"
        )
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, offsets = add_prefix_and_suffix(pc.ascii_lower(texts), b"", b" ")
    is_space = is_whitespace(data)
    is_word_end = np.zeros(len(data), bool)
    is_word_end[1:] = is_space[1:] & ~is_space[:-1]
    keep_mask = ~is_space | is_word_end
    word_ends = np.flatnonzero(is_word_end[keep_mask])
    normalized = data[keep_mask]
    normalized[word_ends] = SPACE
    return Words(
        normalized,
        np.append(0, word_ends + 1),
        np.searchsorted(np.flatnonzero(is_word_end), offsets),
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about `slice_bytes` bytes each, to bound a task's working memory."""
    return bounded_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), slice_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in slices of about `slice_bytes` bytes."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts, slice_bytes)]
        )

    return apply_to_slices(text)
