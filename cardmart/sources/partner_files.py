"""Parse transaction CSV files from external gateways line by line, without loading a whole file into memory.

Each line is a row with `file_name`, `line_no` (1-based) and `line_text`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.csv_lines import field_value, split_fields
from cardmart.operators.joins import lookup
from cardmart.operators.skew import SkewStrategy
from cardmart.schemas import GATEWAY_FIELDS
from cardmart.storage.scratch import materialize

# The header line that gateways have agreed to send.
EXPECTED_HEADER = (
    "TransactionID,CustomerID,CardID,MerchantID,Amount,Currency,"
    "TransactionType,Channel,FraudScore,TransactionDate,SourceFileName"
)
EXPECTED_FIELD_COUNT = len(GATEWAY_FIELDS)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in `folder` as numbered lines. Large files are split into blocks and read in parallel."""
    lines_df = materialize(
        spark.read.text(folder, lineSep="\n").select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("read_as"),
            F.col("value").alias("line_text"),
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.min("read_as").alias("first_read_as"))
        .select(
            "file_name",
            "block",
            (preceding_line_count + 1 - F.col("first_read_as")).alias("shift"),
        )
    )
    return lookup(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (F.col("read_as") + F.col("shift")).alias("line_no"), "line_text"
    )


def line_content() -> Column:
    """Return `line_text` without its trailing carriage return, if any."""
    text = F.col("line_text")
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def is_blank(content: Column) -> Column:
    return F.trim(content) == ""


def header_status() -> Column:
    """Classify a header line as OK, REORDERED (expected columns in a different order) or INVALID."""
    header = F.regexp_replace(line_content(), f"^{_BYTE_ORDER_MARK}", "")
    has_expected_columns = F.sort_array(F.split(header, ",")) == F.lit(
        sorted(EXPECTED_HEADER.split(","))
    )
    return (
        F.when(header == EXPECTED_HEADER, "OK")
        .when(has_expected_columns, "REORDERED")
        .otherwise("INVALID")
    )


def with_header_status(lines_df: DataFrame) -> DataFrame:
    """Add the `header_status` of each line's file. A file without a first line is INVALID."""
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", header_status().alias("header_status")
    )
    return lookup(
        lines_df, headers_df, ["file_name"], skew=SkewStrategy(lines_df, "line_no")
    ).fillna({"header_status": "INVALID"})


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank line after the header into string columns.

    Missing fields are padded with nulls and extra fields are dropped. Both cases set `is_malformed`.
    """
    field_columns = (
        field_value(F.get("fields", index)).alias(name)
        for index, name in enumerate(GATEWAY_FIELDS.names)
    )
    return (
        lines_df.filter((F.col("line_no") > 1) & ~is_blank(line_content()))
        .select("file_name", split_fields(line_content()).alias("fields"))
        .select(
            "file_name",
            *field_columns,
            (F.size("fields") != EXPECTED_FIELD_COUNT).alias("is_malformed"),
        )
    )
