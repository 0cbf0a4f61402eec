"""Test documents and helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "two Words",
    "  Leading, trailing and   inner blanks \n\n",
    "no break em　wide     spaces\x1c\x85 ",
    "ÉÈ İstanbul ß 漢字かな 😀😀 é \x00\x01 �",
    "it's I'LL we've 12,345.60 #*$%&|<> a  <|endoftext|>b\n\n<|endoftext|><|endoftext|",
    "same line\nsame line\n\nsame line\r\n \n \n",
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text from random syllables, with one sentence per line."""
    rng = random.Random(seed)
    syllables = "an be co di el fa go hu in jo ka lu me no or pa qui ro su te".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split the text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def plain_simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
