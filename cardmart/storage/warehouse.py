"""Warehouse storage, with one directory and one catalog schema per layer."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from cardmart.errors import WarehouseError
from cardmart.schemas import TableSpec
from cardmart.storage import catalog
from cardmart.storage.files import Files
from cardmart.storage.scratch import create_scratch_folder
from cardmart.storage.table import Table, read_stored_schema


class Warehouse:
    """Manages the tables under `root`. All state is stored there, so any session can open it and resume.

    Tables are registered in the catalog as `<schema_prefix><layer>.<name>`, such as `gold.dim_card`.
    Set `schema_prefix` to None to skip catalog registration.

    The transaction ID index is created with `buckets` buckets, by default one per shuffle partition,
    so that loads avoid shuffling the historical IDs. Bucketing requires the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str | None = "",
        buckets: int = 0,
    ):
        self.spark = spark
        self.root = Files(spark, root).absolute(root)
        self.schema_prefix = schema_prefix
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._layers: set[str] = set()
        self._tables: dict[TableSpec, Table] = {}
        self._creating = Lock()

    @classmethod
    def temporary(cls, spark: SparkSession, buckets: int = 0) -> "Warehouse":
        """Create an empty warehouse in scratch space without writing to a persistent metastore."""
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        prefix = f"trial_{uuid4().hex[:12]}_" if is_in_memory else None
        return cls(
            spark, create_scratch_folder(spark, "warehouse").path, prefix, buckets
        )

    @classmethod
    def existing(
        cls, spark: SparkSession, root: str, schema_prefix: str | None = ""
    ) -> "Warehouse":
        """Open an existing warehouse and register all of its tables in the catalog."""
        warehouse = cls(spark, root, schema_prefix)
        if not warehouse.stored_tables():
            raise WarehouseError(f"there is no warehouse at {warehouse.root}")
        return warehouse

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse with no cached state, as after a process restart."""
        return Warehouse(self.spark, self.root, self.schema_prefix, self.buckets)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it and its layer's catalog schema if needed."""
        with self._creating:
            if spec not in self._tables:
                path = f"{self.root}/{spec.layer}/{spec.name}"
                self._tables[spec] = Table(
                    self.spark, path, spec, self._catalog_name(spec)
                ).create(self.buckets)
            return self._tables[spec]

    def stored_tables(self) -> list[Table]:
        """List all tables under the warehouse root, regardless of which job created them."""
        fs = Files(self.spark, self.root)
        return [
            self.table(TableSpec(layer, name, schema))
            for layer in sorted(fs.names_in(self.root))
            for name in sorted(fs.names_in(f"{self.root}/{layer}"))
            if (schema := read_stored_schema(fs, f"{self.root}/{layer}/{name}"))
        ]

    def _catalog_name(self, spec: TableSpec) -> str | None:
        if self.schema_prefix is None:
            return None
        schema_name = self.schema_prefix + spec.layer
        if spec.layer not in self._layers:
            catalog.create_schema(
                self.spark,
                catalog.quote_identifier(schema_name),
                f"{self.root}/{spec.layer}",
            )
            self._layers.add(spec.layer)
        return catalog.quote_identifier(schema_name, spec.name)
