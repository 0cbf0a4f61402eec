"""Streaming data quality monitoring for transactions, per gateway file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions import rules, text
from cardmart.plans.cleansing import TRANSACTIONS, nullify_empty_strings
from cardmart.schemas import BIGINT, DATE, STRING, TableSpec, build_schema
from cardmart.sources.extracts import StagedExtracts
from cardmart.storage.warehouse import Warehouse
from cardmart.streaming.job import StreamJob

_FILE_KEY_SCHEMA = build_schema(extract_date=DATE, source_file_name=STRING)

FILE_QUALITY = TableSpec(
    "live",
    "file_quality",
    build_schema(
        _FILE_KEY_SCHEMA,
        rows_seen=BIGINT,
        missing_ids=BIGINT,
        bad_amounts=BIGINT,
        bad_dates=BIGINT,
        future_dates=BIGINT,
        missing_scores=BIGINT,
        scores_out_of_range=BIGINT,
    ),
)


def _quality_metric_conditions() -> dict[str, Column]:
    violations = TRANSACTIONS.faults()
    fraud_score = F.col("fraud_score")
    return {
        "rows_seen": F.lit(True),
        "missing_ids": ~TRANSACTIONS.has_ids(),
        "bad_amounts": violations["BAD_AMOUNT"],
        "bad_dates": violations["BAD_DATE"],
        "future_dates": violations["FUTURE_DATE"],
        "missing_scores": fraud_score.isNull(),
        "scores_out_of_range": ~rules.is_score_in_range(fraud_score),
    }


class QualityStream(StreamJob):
    """Counts violations per extract and file, in any arrival order. A row counts toward every check it fails."""

    def __init__(self, warehouse: Warehouse, inbox: str | None = None):
        super().__init__(warehouse, FILE_QUALITY.name, inbox)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = TRANSACTIONS.parse(nullify_empty_strings(stream_df)).withColumn(
            "fraud_score", text.score("fraud_score")
        )
        return parsed_df.select(
            *_FILE_KEY_SCHEMA.names,
            *(
                condition.alias(name)
                for name, condition in _quality_metric_conditions().items()
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the batch's counts to the stored totals, overwriting the table slice of each affected extract."""
        table = self.warehouse.table(FILE_QUALITY)
        if table.has_applied(batch_id):
            return
        metric_columns = [
            name for name in batch_df.columns if name not in _FILE_KEY_SCHEMA.names
        ]
        increment_df = batch_df.groupBy(*_FILE_KEY_SCHEMA.names).agg(
            *(F.count_if(name).alias(name) for name in metric_columns)
        )
        with StagedExtracts(increment_df) as staged_counts:
            affected_slices = [
                extract_date.isoformat() for extract_date in staged_counts.days
            ]
            combined_df = table.read_slices(affected_slices).unionByName(
                staged_counts.read_all()
            )
            totals_df = combined_df.groupBy(*_FILE_KEY_SCHEMA.names).agg(
                *(F.sum(name).alias(name) for name in metric_columns)
            )
            table.replace_slices(
                affected_slices, totals_df, F.col("extract_date"), batch_id
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(FILE_QUALITY).read()


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the transactions and return counts of missing IDs and invalid values per gateway file."""
    return QualityStream(warehouse or Warehouse.temporary(spark)).backfill(source_dir)
