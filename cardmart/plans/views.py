"""Compatibility views for SQL queries and dashboards that use the source system's column names."""

from cardmart.schemas import LAYER_TABLES
from cardmart.sources.columns import pascal_case
from cardmart.storage import catalog
from cardmart.storage.warehouse import Warehouse


def publish_pascal_case_views(warehouse: Warehouse, schema_prefix: str = "") -> None:
    """Create views over the 14 layer tables so that `SELECT CustomerID FROM gold.Dim_Customer WHERE IsCurrent` works.

    The views reflect later loads. The warehouse must be registered in the catalog under a different schema prefix.
    """
    if warehouse.schema_prefix in (None, schema_prefix):
        raise ValueError(
            "the warehouse needs a schema prefix other than that of the views"
        )
    for spec in LAYER_TABLES:
        schema_name = schema_prefix + spec.layer
        catalog.create_schema(
            warehouse.spark,
            catalog.quote_identifier(schema_name),
            f"{warehouse.root}/views/{spec.layer}",
        )
        column_mapping = {name: pascal_case(name) for name in spec.schema.names}
        table_name = warehouse.table(spec).catalog_name
        catalog.create_renaming_view(
            warehouse.spark,
            catalog.quote_identifier(schema_name, spec.name),
            table_name,
            column_mapping,
        )
