"""Quality rule results, stored as a ledger of per-document failure bitmasks.

Scanning the text is the expensive part of filtering, while the choice of rules changes often.
Each rule is therefore evaluated once, into one bit of a bitmask stored with the text metrics.
Policies, policy comparisons and ablations are then bitwise operations on that narrow table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.llm.frames import column
from cardmart.llm.quality_measures import measure_text


@dataclass(frozen=True)
class Rule:
    """A failure condition on the text metrics. Stored ledgers rely on `bit`, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repetitive", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words AND n_symbols > 4"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(5, "stuttering", "100 * n_stutters > 35 * n_words"),
    Rule(6, "garbled", "100 * n_garbled > 2 * word_chars"),
    Rule(7, "mostly_digits", "100 * n_digits > 60 * word_chars"),
    Rule(8, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "few_letters", "100 * n_letterless_words > 45 * n_words"),
    Rule(10, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(11, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(12, "unfinished_lines", "100 * n_unfinished_lines > 88 * n_lines"),
)


def rule_mask(names: Iterable[str]) -> int:
    """Return the combined bitmask of the named rules."""
    masks = {rule.name: rule.mask for rule in RULES}
    return sum(masks[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any `fatal` rule, or more than `tolerance` of the `warnings`."""

    version: int
    fatal: int
    warnings: int = 0
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        warning_count = F.bit_count(failure_bits.bitwiseAND(self.warnings))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            warning_count <= self.tolerance
        )

    def decisive_bits(self, failure_bits: Column) -> Column:
        """Return the bitmask of rules whose individual removal would let a rejected document pass."""
        decisive_mask = _build_bitmask(
            (rule, self.keeps(failure_bits.bitwiseAND(~rule.mask))) for rule in RULES
        )
        return F.when(self.keeps(failure_bits), 0).otherwise(decisive_mask)


BASE_POLICY = Policy(1, fatal=rule_mask(["too_short", "repetitive"]))
JUNK_POLICY = Policy(
    2,
    fatal=BASE_POLICY.fatal
    | rule_mask(
        [
            "symbol_heavy",
            "odd_word_length",
            "shouting",
            "stuttering",
            "garbled",
            "mostly_digits",
        ]
    ),
)
# Good documents, such as lists or poems, may trigger one warning but rarely two.
CURRENT_POLICY = Policy(
    3,
    fatal=JUNK_POLICY.fatal,
    warnings=rule_mask(
        [
            "duplicate_lines",
            "few_letters",
            "bullet_list",
            "trailing_off",
            "unfinished_lines",
        ]
    ),
    tolerance=1,
)
POLICIES = (BASE_POLICY, JUNK_POLICY, CURRENT_POLICY)


def build_ledger(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per document with its `doc_id`, the metrics from `measure_text`, and `failure_bits`.

    Null or empty text has no words and so fails `too_short`. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input gives empty output.
    """
    return _evaluate_rules(documents, column(id_column).alias("doc_id"), text_column)


def write_ledger(
    documents: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the ledger as Parquet to a new folder, and return the stored table."""
    ledger = build_ledger(documents, id_column, text_column)
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add or replace `kept`, `policy_version` and `decisive_bits` without reading any text."""
    bits = F.col("failure_bits")
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": F.lit(policy.version),
            "decisive_bits": policy.decisive_bits(bits),
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = CURRENT_POLICY, text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass `policy`, with all their columns. Needs no stored ledger or shuffle."""
    evaluated = _evaluate_rules(documents, F.struct("*").alias("document"), text_column)
    return apply_policy(evaluated, policy).filter("kept").select("document.*")


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy: one row per `policy_version` and `rule`, none for an empty ledger.

    `kept_documents` pass the policy and `failed_documents` fail the rule. `rescued_documents` and `rescued_words`
    count what removing the rule would recover. `always_with_bits` and `ever_with_bits` are the other rules failed
    by all and by any of the failing documents, respectively; they help identify redundant rules.
    """
    bits = F.col("failure_bits")
    counts_by_mask = ledger.groupBy(bits).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_results = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            policy.keeps(bits).alias("kept"),
            policy.decisive_bits(bits).alias("decisive_bits"),
        )
        for policy in policies
    ]
    rules = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.mask).cast("bigint").alias("mask"),
        )
        for rule in RULES
    ]
    failed = bits.bitwiseAND(F.col("mask")) != 0
    is_decisive = F.col("decisive_bits").bitwiseAND(F.col("mask")) != 0
    other_failures = F.when(failed, bits.bitwiseXOR(F.col("mask")))

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

    return (
        counts_by_mask.select("*", F.inline(F.array(*policy_results)))
        .select("*", F.inline(F.array(*rules)))
        .groupBy("policy_version", "rule", "mask")
        .agg(
            sum_if("documents", F.col("kept")).alias("kept_documents"),
            sum_if("documents", failed).alias("failed_documents"),
            sum_if("documents", is_decisive).alias("rescued_documents"),
            sum_if("words", is_decisive).alias("rescued_words"),
            F.bit_and(other_failures).alias("always_with_bits"),
            F.bit_or(other_failures).alias("ever_with_bits"),
        )
    )


def _evaluate_rules(
    documents: DataFrame, passthrough: Column, text_column: str
) -> DataFrame:
    """Return the `passthrough` column, the text metrics and `failure_bits`.

    The metrics are produced by a generator to block predicate pushdown. With plain columns,
    a filter on the bitmask would recompute the metrics for every rule.
    """
    metrics = documents.select(
        passthrough, F.inline(F.array(measure_text(column(text_column))))
    )
    return metrics.withColumn(
        "failure_bits", _build_bitmask((rule, F.expr(rule.fails_if)) for rule in RULES)
    )


def _build_bitmask(conditions: Iterable[tuple[Rule, Column]]) -> Column:
    bits = (
        F.when(condition, rule.mask).otherwise(0).cast("bigint")
        for rule, condition in conditions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
