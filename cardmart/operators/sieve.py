"""Bloom filters that isolate the few rows affected by a join or ranking, so the rest avoid a shuffle.

Each relevant key sets three bits in a fixed-size filter, which is broadcast. A row with any of its bits
unset definitely has no match. The remaining rows go through the exact operation, so a saturated filter
(tens of millions of keys) causes a larger shuffle but never changes the result.

The input is scanned more than once, so it should be file-backed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import lookup, union_all, with_keys, without_keys
from cardmart.operators.skew import SkewStrategy

# The filter has at most 2**20 rows, each a 64-bit word. The lower 18 bits of a hash select three bits in its word.
_ROW_BITS, _CHOICE_BITS = 20, 18
_BLOOM_WORD_INDEX_SQL = f"shiftright(_hash, {_CHOICE_BITS})"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
    for shift in range(0, _CHOICE_BITS, 6)
)


def _hash(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _ROW_BITS - _CHOICE_BITS).alias(
        "_hash"
    )


def _split(
    rows: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    bloom_filter_df = hashes_df.groupBy(F.expr(f"{_BLOOM_WORD_INDEX_SQL} AS _row")).agg(
        F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits")
    )
    probed_df = rows.select("*", _hash(keys)).join(
        F.broadcast(bloom_filter_df), F.expr(f"{_BLOOM_WORD_INDEX_SQL} = _row"), "left"
    )
    might_match = F.expr(f"(({_BLOOM_MASK_SQL}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.filter(might_match).select(*rows.columns), probed_df.filter(
        ~might_match
    ).select(*rows.columns)


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `others` and definite non-matches. Key types must match on both sides."""
    return _split(rows, keys, others.select(_hash(keys)))


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates on `keys` and definitely unique rows. Only hashes are shuffled."""
    return _split(rows, keys, rows.groupBy(_hash(keys)).count().filter("count > 1"))


def with_few_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join like `with_keys`, optimized for inputs where few rows match."""
    candidates_df, _ = split_by_bloom_filter(rows, others, keys)
    return with_keys(candidates_df, others, keys)


def without_few_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join like `without_keys`, optimized for inputs where few rows match."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, others, keys)
    return unmatched_df.unionByName(without_keys(candidates_df, others, keys))


def lookup_few(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    skew: SkewStrategy | None = None,
) -> DataFrame:
    """Left join like `lookup`, optimized for inputs where few rows match."""
    candidates_df, unmatched_df = split_by_bloom_filter(rows, table, on)
    return union_all([lookup(candidates_df, table, on, skew=skew), unmatched_df])
