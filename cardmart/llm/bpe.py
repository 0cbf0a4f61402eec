"""Byte-level BPE encoding and decoding of text columns, with token ids matching the `tokenizers` library.

Both operations run per partition, without a shuffle. Most words in a batch of texts are repeated, so only
the distinct ones are split and merged.
"""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cardmart.llm.arrays import (
    bounded_slices,
    from_bytes,
    concat_selected_lists,
    lengths_to_offsets,
    to_bytes,
)
from cardmart.llm.frames import column
from cardmart.llm.merge_tree import Merges, merge_words, pair_key
from cardmart.llm.texts import SPACE, is_whitespace, map_texts

# Pre-tokenization pattern of byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

ENCODING_SLICE_BYTES = 12 << 20
_DECODING_SLICE_IDS = 1 << 20


class Vocabulary(NamedTuple):
    """A byte-level BPE tokenizer, small enough to be serialized with every task."""

    merges: Merges
    spellings: pa.Array
    """The bytes of each token, indexed by token id."""
    special_tokens: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text are recognized, and null gives an empty list."""
        data, text_offsets = to_bytes(texts)
        chunk_offsets = self._safe_cuts(data, text_offsets)
        chunks = pc.dictionary_encode(from_bytes(data, chunk_offsets))
        chunk_ids = self._encode_chunks(chunks.dictionary)
        return concat_selected_lists(
            chunk_ids, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = pc.list_flatten(ids)
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        data, token_offsets = to_bytes(
            self.spellings.take(pc.if_else(is_known, flat_ids, None))
        )
        text_bytes = from_bytes(
            data, token_offsets[lengths_to_offsets(_list_lengths(ids))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets that do not affect pre-tokenization.

        Splits fall between texts and before the last whitespace byte preceding regular text.
        """
        is_regular_byte = np.arange(256) > SPACE
        is_regular_byte[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_tokens),
            ]
        ] = False
        whitespace_positions = np.flatnonzero(is_whitespace(data[:-1]))
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[whitespace_positions] = is_regular_byte[
            data[1:][whitespace_positions]
        ]
        # Ignore the lookahead at the last byte of a text, since the following byte belongs to the next text.
        split_mask[text_offsets - 1] = False
        split_mask[text_offsets] = True
        return np.flatnonzero(split_mask)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pretokenize = _build_pretokenizer()
        split_special = regex.compile(
            r"(\L<special>)", special=self.special_tokens
        ).split
        has_special = np.zeros(len(chunks), bool)
        for token in self.special_tokens:
            has_special |= pc.match_substring(chunks, token).to_numpy(
                zero_copy_only=False
            )

        words, offsets = [], [0]
        for chunk, chunk_has_special in zip(
            chunks.to_numpy(zero_copy_only=False), has_special.tolist()
        ):
            text = chunk.decode(errors="replace")
            if chunk_has_special:
                for part in split_special(text):
                    words += (
                        [part] if part in self.special_tokens else pretokenize(part)
                    )
            else:
                words += pretokenize(text)
            offsets.append(len(words))

        # Prepend the special tokens so they get the first dictionary indices and can be excluded from merging.
        num_special = len(self.special_tokens)
        encoded = pc.dictionary_encode(
            pa.array([*self.special_tokens, *words], pa.large_string())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self.special_tokens.values()],
            pa.list_(pa.int32()),
        )
        word_ids = pa.concat_arrays(
            [special_ids, merge_words(encoded.dictionary[num_special:], self.merges)]
        )
        return concat_selected_lists(
            word_ids, encoded.indices[num_special:], np.array(offsets)
        )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE tokenizer from a `tokenizers` JSON file. Other tokenizer types raise `ValueError`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    alphabet = _byte_level_alphabet()
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    token_bytes = {
        i: bytes(map(char_to_byte.get, token))
        for token, i in vocab.items()
        if token not in special_tokens
    }
    token_bytes |= {i: token.encode() for token, i in special_tokens.items()}

    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    keys = np.array(
        [
            *(pair_key(vocab[left], vocab[right]) for left, right in pairs),
            np.iinfo(np.int64).max,
        ]
    )
    ranks = np.argsort(keys)
    merges = Merges(
        byte_tokens=np.array([vocab[char] for char in alphabet], np.int32),
        pairs=keys[ranks],
        ranks=ranks,
        results=np.array([vocab[left + right] for left, right in pairs], np.int32),
    )
    bytes_by_id = pa.array(
        [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)],
        pa.large_binary(),
    )
    return Vocabulary(merges, bytes_by_id, special_tokens)


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add or replace the column `output` with the token ids of each text, without truncation.

    A null or empty text gives an empty list. The row count is unchanged.
    """
    ids = map_texts(
        vocabulary.encode, column(text_column), "array<int>", ENCODING_SLICE_BYTES
    )
    return df.withColumn(output, ids)


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", output: str = "text"
) -> DataFrame:
    """Add or replace the column `output` with the text decoded from each list of token ids.

    Special tokens are included, null and unknown ids are skipped, and a null list gives an empty string.
    """
    return df.withColumn(output, _decode_ids(column(ids_column), vocabulary))


def _decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        row_slices = bounded_slices(_list_lengths(id_lists), _DECODING_SLICE_IDS)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[row_slice]) for row_slice in row_slices]
        )

    return decode_batch(ids)


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a function that splits text using `WORD_PATTERN`.

    Regex engines disagree on whether the newest Unicode characters are letters. Python treats those as
    non-printable, so the few texts that contain one fall back to the slower `tokenizers` engine.
    """
    fast_split = regex.compile(WORD_PATTERN).findall
    exact_split = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
    return lambda text: (
        fast_split(text)
        if text.lstrip().isprintable()
        else [word for word, _ in exact_split(text)]
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != SPACE else next(placeholders)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pretokenizer.get("type")) == ("BPE", "ByteLevel")
        and pretokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pretokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or regex.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
