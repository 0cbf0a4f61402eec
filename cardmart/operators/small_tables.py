"""Transfer configuration and run reports between Spark and the Python driver. Not for business data."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def iter_config_batches(
    config_df: DataFrame, batch_size: int = 200
) -> Iterator[tuple[Row, ...]]:
    """Iterate over a manually maintained config table in batches, to keep each batch's query plan small."""
    return batched(config_df.toLocalIterator(), batch_size)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker to read. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
