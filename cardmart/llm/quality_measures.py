"""Text metrics for the quality rules, computed with Spark's built-in functions and without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 5

# Character classes counted over the whole text, and markers matched against its non-blank lines.
_CHARACTER_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_garbled": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
}
_BULLETS = ["-", "*", "•", "‣", "◦"]
_ELLIPSES = ["...", "…"]
_SENTENCE_ENDS = [".", "!", "?", '"', "'", "”", "»", ")", ":", "。", "！", "？"]


def measure_text(text: Column) -> Column:
    """Return a struct of counts over the whole text. Null text is treated as empty.

    - `n_words`, and `word_chars`: the number of code points in words.
    - `n_symbols`, `n_capitals`, `n_digits` and `n_garbled` (control and replacement characters).
    - `n_letterless_words`, and `n_stutters`: words equal to the previous word.
    - `n_repeat_words`: words covered by any repeated 5-gram, including its first occurrence.
    - `n_lines` (non-blank), and among them `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines`,
      `n_ellipsis_lines` and `n_unfinished_lines` (without closing punctuation).
    """
    content = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_lines(
            matches: Callable[[Column, str], Column], marks: list[str]
        ) -> Column:
            trimmed = F.transform(
                lines, lambda line: F.trim(F.replace(line, F.lit("\r")))
            )
            return F.size(
                F.filter(
                    trimmed,
                    lambda line: F.exists(
                        F.lit(marks), lambda mark: matches(line, mark)
                    ),
                )
            )

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            **{
                name: F.regexp_count(content, F.lit(pattern))
                for name, pattern in _CHARACTER_CLASS_PATTERNS.items()
            },
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_lines(F.startswith, _BULLETS),
            "n_ellipsis_lines": count_lines(F.endswith, _ELLIPSES),
            "n_unfinished_lines": F.size(lines)
            - count_lines(F.endswith, _SENTENCE_ENDS),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in metrics.items())
        )

    all_words = F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a cheap hash check precedes the exact comparison."""
    ngram_count = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), ngram_count)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated: Column) -> Column:
        added = F.transform(
            repeated,
            lambda start, i: F.least(
                start - F.get(repeated, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )
