from collections import Counter

from pyspark.sql import functions as F

from cardmart.llm import quality_ledger as quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    split_words,
)

# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": "Nine words are just one too few to stay.",
    "repetitive": (generate_prose(1, 24) + "\n") * 2 + generate_prose(2),
    "symbol_heavy": " | ".join(generate_prose(3).split()),
    "odd_word_length": " ".join(word * 9 for word in generate_prose(4).split()),
    "shouting": generate_prose(5).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in generate_prose(6).split()),
    "garbled": generate_prose(7).replace("a", "�"),
    "mostly_digits": " ".join(f"n{i * 7919}" for i in range(1, 50)),
}
BULLETED_TEXT = "\n".join(f"- {line}" for line in generate_prose(8).splitlines())


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def keeps(policy, failure_bits):
    return (
        not failure_bits & policy.fatal
        and (failure_bits & policy.warnings).bit_count() <= policy.tolerance
    )


def test_counts_match_brute_force(spark):
    overlapping_texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e f a b c d",
        "a b " * 50_000,
        generate_prose(9, 60_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), *overlapping_texts]
    ledger_df = quality.build_ledger(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    actual = ledger_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert list(map(tuple, actual)) == list(map(counted, texts))


def test_policies_and_ablations_need_only_stored_failure_bits(spark, tmp_path):
    passing_texts = [
        BULLETED_TEXT,
        generate_prose(10),
        "Ten words are just enough for a text to stay.",
    ]
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        BULLETED_TEXT.replace(".", ""),
        None,
        *passing_texts,
    ]
    ledger_df = quality.write_ledger(
        make_documents_df(spark, enumerate(texts)), str(tmp_path / "ledger")
    )
    rows = quality.apply_policy(ledger_df).orderBy("doc_id").collect()
    assert "text" not in ledger_df.columns
    assert all(
        row.failure_bits & quality.rule_mask([name])
        for row, name in zip(rows, LOW_QUALITY_TEXTS)
    )
    assert [row.kept for row in rows] == [False] * (len(texts) - 3) + [True] * 3

    report = {
        (row.policy_version, row.rule): row
        for row in quality.compute_ablations(ledger_df).collect()
    }
    for policy in quality.POLICIES:
        kept_count = sum(keeps(policy, row.failure_bits) for row in rows)
        for rule in quality.RULES:
            ablation = report[policy.version, rule.name]
            assert ablation.kept_documents == kept_count
            assert ablation.failed_documents == sum(
                bool(row.failure_bits & rule.mask) for row in rows
            )
            assert (
                ablation.rescued_documents
                == sum(keeps(policy, row.failure_bits & ~rule.mask) for row in rows)
                - kept_count
            )
    bullet_ablation = report[3, "bullet_list"]
    assert (bullet_ablation.always_with_bits, bullet_ablation.ever_with_bits) == (
        0,
        quality.rule_mask(["unfinished_lines"]),
    )


def test_max_repeated_word_ratio_is_twenty_percent(spark):
    texts = [
        " ".join(["v w x y z", *(f"u{n}" for n in range(unique_count)), "v w x y z"])
        for unique_count in (40, 39)
    ]
    result_df = quality.apply_policy(
        quality.build_ledger(make_documents_df(spark, enumerate(texts))),
        quality.BASE_POLICY,
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [True, False]


def test_filter_preserves_rows_and_computes_metrics_once(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_prose(1)),
            (1, generate_prose(1)),
            (None, generate_prose(2)),
            (3, None),
        ],
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("kept", "failure_bits", "document", "n_words", "a.b")
        }
    )
    filtered_df = quality.filter_by_policy(docs_df)
    assert Counter(filtered_df.collect()) == Counter(
        docs_df.filter("text IS NOT NULL").collect()
    )
    assert "Exchange" not in get_executed_plan(
        filtered_df
    ) and "Python" not in get_executed_plan(filtered_df)
    assert not any(
        "regexp" in line
        for line in get_executed_plan(filtered_df).splitlines()
        if "Filter" in line
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.compute_ablations(
        quality.build_ledger(make_documents_df(spark, []))
    ).isEmpty()
