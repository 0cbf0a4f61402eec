"""Streaming fraud monitoring for incoming transactions."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import rules
from cardmart.functions.dates import MICROS_PER_MINUTE
from cardmart.functions.logic import is_true
from cardmart.functions.measures import money_total
from cardmart.operators.increments import add_to_totals, filter_new_rows
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.operators.time_windows import (
    find_candidate_sessions,
    session_period,
    merge_candidate_sessions,
)
from cardmart.plans.cleansing import TRANSACTIONS, cleanse_without_dedup
from cardmart.plans.dimensions import MERCHANT
from cardmart.plans.star import DerivedStarSchema
from cardmart.schemas import (
    BIGINT,
    BOOLEAN,
    MONEY_TOTAL,
    SILVER_TRANSACTIONS,
    STRING,
    TIMESTAMP_NTZ,
    TableSpec,
    build_schema,
    select_fields,
)
from cardmart.session import run_steps_concurrently
from cardmart.storage.scratch import materialize, scratch_copy
from cardmart.storage.table import Table
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.job import ExtractStreamJob, StreamJob

# A day's totals are finalized once a transaction dated more than this many days later has arrived.
ALLOWED_LATENESS_DAYS = 7

# A burst is a session of at least this many transactions on a card, each less than BURST_GAP after the previous one.
BURST_MIN_EVENTS = 3
BURST_GAP = 30 * MICROS_PER_MINUTE
_WEEKS_PER_SLICE = 4

_SILVER_SCHEMA = SILVER_TRANSACTIONS.schema
_ALERT_SCHEMA = select_fields(
    _SILVER_SCHEMA,
    "transaction_id",
    "card_id",
    "merchant_id",
    "transaction_date",
    "amount",
)
_DAILY_KEY_SCHEMA = select_fields(_SILVER_SCHEMA, "transaction_date", "channel")
_COUNTED_SCHEMA = build_schema(
    select_fields(
        _SILVER_SCHEMA, "extract_date", "transaction_id", "amount", "is_fraud"
    ),
    _DAILY_KEY_SCHEMA,
)
_EVENT_SCHEMA = select_fields(
    _SILVER_SCHEMA, "transaction_id", "card_id", "authorized_at"
)
_RUN_SCHEMA = build_schema(
    card_id=STRING, first_at=TIMESTAMP_NTZ, last_at=TIMESTAMP_NTZ, event_count=BIGINT
)

ALERTS = TableSpec(
    "live",
    "fraud_alerts",
    build_schema(
        _ALERT_SCHEMA, merchant_category=STRING, risk_level=STRING, priority=STRING
    ),
)
COUNTED_FACTS = TableSpec(
    "live", "counted_transactions", build_schema(_COUNTED_SCHEMA, is_late=BOOLEAN)
)
LATE_FACTS = TableSpec("live", "late_transactions", _COUNTED_SCHEMA)
DAILY_FRAUD = TableSpec(
    "live",
    "daily_fraud",
    build_schema(
        _DAILY_KEY_SCHEMA,
        transactions=BIGINT,
        revenue=MONEY_TOTAL,
        fraud_count=BIGINT,
        late_transactions=BIGINT,
        late_amount=MONEY_TOTAL,
    ),
)
CARD_EVENTS = TableSpec(
    "live",
    "card_events",
    build_schema(_EVENT_SCHEMA, period=BIGINT, batch_id=BIGINT),
    sorted_by="period",
)
CARD_RUNS = TableSpec("live", "card_runs", build_schema(_RUN_SCHEMA, period=BIGINT))
CARD_SESSIONS = TableSpec("live", "card_sessions", _RUN_SCHEMA)


class AlertStream(StreamJob):
    """Emits one alert per flagged transaction. Duplicates are ignored; a corrected amount emits a new alert.

    Each micro-batch is joined to the merchant versions that are current in the warehouse at
    processing time, unless `merchants` is provided.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str | None = None,
        merchants: DataFrame | None = None,
    ):
        super().__init__(warehouse, ALERTS.name, inbox)
        self._merchants = merchants

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            cleanse_without_dedup(stream_df, TRANSACTIONS)
            .filter("is_fraud")
            .select(*_ALERT_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_table = self.warehouse.table(ALERTS)
        merchants_df = (
            self.warehouse.table(MERCHANT.table).read_open()
            if self._merchants is None
            else self._merchants
        )
        new_alerts_df = filter_new_rows(
            alerts_table, batch_df.distinct(), _ALERT_SCHEMA.names
        )
        enriched_df = lookup(
            new_alerts_df,
            merchants_df,
            ["merchant_id"],
            skew=SkewStrategy(batch_df, "transaction_id"),
        )
        is_urgent = F.col("is_high_risk") & rules.is_high_value(F.col("amount"))
        alerts_table.append(
            enriched_df.withColumn(
                "priority", F.when(is_urgent, "URGENT").otherwise("NORMAL")
            )
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(ALERTS).read()


class DailyFraudStream(ExtractStreamJob):
    """Maintains totals per day and channel.

    A late-arriving transaction for a finalized day does not change that day's published metrics. It is
    counted in the `late_` columns and written to a separate table instead.
    """

    columns = _COUNTED_SCHEMA.names

    def __init__(self, warehouse: Warehouse, inbox: str | None = None):
        super().__init__(warehouse, DAILY_FRAUD.name, inbox)

    def load(self, extract_df: DataFrame, extract_date: date) -> None:
        """Append an extract's new facts, then update the totals and late-transaction tables from them.

        Each write is labelled with the extract date, so a restart completes a partial load idempotently.
        """
        counted_table, late_table, totals_table = map(
            self.warehouse.table, (COUNTED_FACTS, LATE_FACTS, DAILY_FRAUD)
        )
        label = extract_date.isoformat()
        if not counted_table.has_applied(label):
            max_transaction_date = (
                totals_table.read().agg(F.max("transaction_date")).scalar()
            )
            is_day_finalized = is_true(
                F.datediff(max_transaction_date, "transaction_date")
                > ALLOWED_LATENESS_DAYS
            )
            new_facts_df = filter_new_rows(
                counted_table, extract_df, ["transaction_id"]
            )
            counted_table.append(
                new_facts_df.withColumn("is_late", is_day_finalized), label
            )

        facts_df = counted_table.read().filter(F.col("extract_date") == extract_date)
        is_late = F.col("is_late")
        increment_df = facts_df.groupBy(*_DAILY_KEY_SCHEMA.names).agg(
            F.count_if(~is_late).alias("transactions"),
            money_total("amount", ~is_late).alias("revenue"),
            F.count_if(~is_late & F.col("is_fraud")).alias("fraud_count"),
            F.count_if(is_late).alias("late_transactions"),
            money_total("amount", is_late).alias("late_amount"),
        )
        updates = [
            partial(
                add_to_totals,
                totals_table,
                increment_df,
                _DAILY_KEY_SCHEMA.names,
                label,
            )
        ]
        if not late_table.has_applied(label):
            updates.append(partial(late_table.append, facts_df.filter(is_late), label))
        run_steps_concurrently(self.spark, *updates)

    def result(self) -> DataFrame:
        return self.warehouse.table(DAILY_FRAUD).read()


class SessionStream(StreamJob):
    """Sessionizes card transactions to detect bursts of activity. Events may arrive out of order.

    A late transaction may extend or merge existing sessions, so candidate sessions are kept per week and
    recomputed from stored events for only the cards and weeks a batch affects. Candidate and merged
    sessions are partitioned into four-week slices, and a batch overwrites only the slices that changed.
    """

    def __init__(self, warehouse: Warehouse, inbox: str | None = None):
        super().__init__(warehouse, CARD_SESSIONS.name, inbox)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            cleanse_without_dedup(stream_df, TRANSACTIONS)
            .filter("authorized_at IS NOT NULL")
            .select(*_EVENT_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_table, candidates_table, sessions_table = map(
            self.warehouse.table, (CARD_EVENTS, CARD_RUNS, CARD_SESSIONS)
        )
        if not events_table.has_applied(batch_id):
            new_events_df = filter_new_rows(
                events_table, batch_df.distinct(), _EVENT_SCHEMA.names
            ).withColumns(
                {
                    "period": session_period("authorized_at", BURST_GAP),
                    "batch_id": F.lit(batch_id),
                }
            )
            events_table.append(new_events_df, batch_id)

        batch_events_df = events_table.read().filter(F.col("batch_id") == batch_id)
        # Weeks are low-cardinality, so collecting them is safe. As literals they let the scan skip all other weeks.
        if weeks := [
            str(row.period)
            for row in batch_events_df.select("period").distinct().collect()
        ]:
            week_filter = F.expr(f"period IN ({', '.join(weeks)})")
            cards_df = batch_events_df.select("card_id").distinct()
            week_events_df = events_table.read().filter(week_filter)
            affected_df = lookup(
                week_events_df,
                cards_df,
                ["card_id"],
                "left_semi",
                skew=SkewStrategy(week_events_df, "authorized_at"),
            )
            candidates_df = find_candidate_sessions(
                affected_df, "card_id", "authorized_at", BURST_GAP, BURST_MIN_EVENTS
            )
            _replace_runs(candidates_table, cards_df, candidates_df, week_filter)
            card_candidates_df = lookup(
                candidates_table.read(), cards_df, ["card_id"], "left_semi"
            )
            _replace_runs(
                sessions_table,
                cards_df,
                merge_candidate_sessions(
                    card_candidates_df, "card_id", BURST_GAP, BURST_MIN_EVENTS
                ),
                F.lit(True),
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(CARD_SESSIONS).read()


def _replace_runs(
    table: Table, cards_df: DataFrame, replacement_df: DataFrame, time_filter: Column
) -> None:
    """Replace the given cards' stored sessions that match `time_filter` with `replacement_df`.

    No skew handling is needed: a card's sessions are at least one gap apart, so the time range bounds their count.
    """
    slice_key = session_period("first_at", BURST_GAP * _WEEKS_PER_SLICE).cast("string")
    existing_df = lookup(
        table.read().filter(time_filter), cards_df, ["card_id"], "left_semi"
    )
    with scratch_copy(replacement_df.select(*existing_df.columns)) as staged_df:
        diff_df = (
            existing_df.union(staged_df)
            .groupBy(*existing_df.columns)
            .count()
            .filter("count = 1")
        )
        if changed_slices := [
            name for (name,) in diff_df.select(slice_key).distinct().collect()
        ]:
            unaffected_df = lookup(
                table.read_slices(changed_slices),
                cards_df,
                ["card_id"],
                "left_anti",
                time_filter,
            )
            table.replace_slices(
                changed_slices,
                unaffected_df.union(staged_df.filter(slice_key.isin(changed_slices))),
                slice_key,
            )


def stream_fraud_alerts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the transactions and return fraud alerts, marking high-value ones at high-risk merchants URGENT."""
    current_merchants_df = DerivedStarSchema(spark, source_dir).current(MERCHANT)
    merchants_df = materialize(
        current_merchants_df.select(
            "merchant_id", "merchant_category", "risk_level", "is_high_risk"
        )
    )
    return AlertStream(
        warehouse or Warehouse.temporary(spark), merchants=merchants_df
    ).backfill(source_dir)


def stream_daily_fraud(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the extracts and return daily fraud totals, with late-arriving transactions counted separately."""
    return DailyFraudStream(warehouse or Warehouse.temporary(spark)).backfill(
        source_dir
    )


def stream_card_sessions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the transactions and return card sessions of three or more events with gaps under 30 minutes."""
    return SessionStream(warehouse or Warehouse.temporary(spark)).backfill(source_dir)
