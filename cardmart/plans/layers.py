"""Load a single extract through the bronze, silver and gold layers."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from cardmart.plans.cleansing import ENTITIES, TRANSACTIONS, Entity
from cardmart.plans.dimensions import DIMENSIONS, load_dates, load_dimension
from cardmart.plans.facts import id_index, load_facts
from cardmart.plans.silver import load_silver, load_silver_dates
from cardmart.schemas import FACT_TRANSACTIONS, SILVER_DATES, TableSpec
from cardmart.session import run_steps_concurrently
from cardmart.storage.table import LoadReport
from cardmart.storage.warehouse import Warehouse


def load_layers(
    warehouse: Warehouse,
    extract_date: date,
    bronze_loader: Callable[[Entity], LoadReport],
    entities: Collection[Entity] = ENTITIES,
    with_gold: bool = True,
    with_facts: bool = True,
) -> list[LoadReport]:
    """Overwrite the bronze and silver tables of `entities` with one extract, then load it into their gold tables.

    If `with_facts` is false, the caller is responsible for the fact table and its index.
    """
    dimensions_by_entity = {
        dimension.entity: dimension for dimension in DIMENSIONS if with_gold
    }

    def read_warehouse_table(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read()

    def load_entity(entity: Entity) -> list[LoadReport]:
        reports = [bronze_loader(entity), load_silver(warehouse, entity)]
        if entity in dimensions_by_entity:
            reports.append(
                load_dimension(
                    warehouse,
                    dimensions_by_entity[entity],
                    read_warehouse_table(entity.silver),
                    extract_date,
                )
            )
        return reports

    def index_existing_facts() -> None:
        if with_facts:
            id_index(warehouse, warehouse.table(FACT_TRANSACTIONS))

    def load_fact_table() -> list[LoadReport]:
        return (
            [
                load_facts(
                    warehouse, read_warehouse_table(TRANSACTIONS.silver), extract_date
                )
            ]
            if with_facts
            else []
        )

    def load_date_tables() -> list[LoadReport]:
        return [
            load_silver_dates(warehouse),
            load_dates(warehouse, read_warehouse_table(SILVER_DATES)),
        ]

    # Load the much smaller dimensions into gold and index existing facts while transactions are being cleansed.
    _, *reports = run_steps_concurrently(
        warehouse.spark,
        index_existing_facts,
        *(partial(load_entity, entity) for entity in entities)
    )
    if with_gold and TRANSACTIONS in entities:
        reports += run_steps_concurrently(
            warehouse.spark, load_fact_table, load_date_tables
        )
    return list(chain(*reports))
