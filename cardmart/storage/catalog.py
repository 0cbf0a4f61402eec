"""Catalog entries that let SQL users and reporting tools query the warehouse by table name."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

from cardmart.errors import TableConflictError

_HOME_PROPERTY = "cardmart.home"


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(*parts: str) -> str:
    """Quote and escape a multipart identifier for use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_string_literal(location)}"
    )


def create_table(
    spark: SparkSession, name: str, definition: str, root_path: str, location: str
) -> None:
    """Create an external table if it does not exist. Raise if `name` exists but is not registered to `root_path`."""
    if spark.catalog.tableExists(name):
        existing_root = spark.sql(
            f"SHOW TBLPROPERTIES {name} ({_sql_string_literal(_HOME_PROPERTY)})"
        ).first()["value"]
        if existing_root != root_path:
            raise TableConflictError(
                f"{name} exists and is not the table at {root_path}; use a schema prefix"
            )
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {_sql_string_literal(location)} "
        f"TBLPROPERTIES ({_sql_string_literal(_HOME_PROPERTY)} = {_sql_string_literal(root_path)})"
    )


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, target_table: str, folder: str
) -> None:
    """Write bucketed files to `folder` through a staging table in the same schema as `target_table`.

    Spark only supports bucketed writes to tables. The staging table is external, so dropping it keeps the files.
    """
    schema, _, _ = target_table.rpartition(".")
    staging_table = f"{schema}.writing_{uuid4().hex}"
    writer.saveAsTable(staging_table, format="parquet", path=folder)
    spark.sql(f"DROP TABLE {staging_table}")


def set_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(location)}")


def create_renaming_view(
    spark: SparkSession, name: str, table: str, column_mapping: Mapping[str, str]
) -> None:
    columns = ", ".join(
        f"{quote_identifier(old)} AS {quote_identifier(new)}"
        for old, new in column_mapping.items()
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {table}")
