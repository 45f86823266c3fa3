"""Read input tables from a folder or catalog database using their declared schemas."""

from functools import cached_property
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from shelfcast.schemas import SCHEMAS, STORED_TABLES
from shelfcast.sources import files
from shelfcast.sources.store import Store, StoreVersion

CATALOG_PREFIX = "catalog:"


def _cached_table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """A reader for the input tables at a location.

    In a folder, each name resolves to the published table, falling back to `<name>.parquet`. A location such
    as `catalog:retail` refers to a database in the Spark catalog instead.
    """

    feed = _cached_table("store_feed")
    csv_lines = _cached_table("csv_lines")
    products = _cached_table("products")
    sales = _cached_table("product_sales")
    context = _cached_table("sales_context")
    inventory = _cached_table("inventory")
    suppliers = _cached_table("suppliers")
    requests = _cached_table("tool_requests")
    model_trees = _cached_table("model_trees")
    templates = _cached_table("factor_templates")

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._namespace = (
            location.removeprefix(CATALOG_PREFIX)
            if location.startswith(CATALOG_PREFIX)
            else None
        )
        self._published = None if self._namespace else Store(spark, location).current()

    def __contains__(self, name: str) -> bool:
        if self._namespace:
            return self.spark.catalog.tableExists(f"{self._namespace}.{name}")
        return name in self._published or files.exists(self.spark, *self._paths(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise `ValueError` for an unknown table name."""
        if name not in SCHEMAS:
            raise ValueError(
                f"Unknown table '{name}'; choose from {', '.join(SCHEMAS)}"
            )
        if self._namespace:
            return self.spark.table(f"{self._namespace}.{name}").to(SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self._paths(name))

    def stored(self) -> dict[str, DataFrame]:
        """Return the five stored tables, keyed by name."""
        return {table.name: self.read(table.name) for table in STORED_TABLES}

    def files_digest(self, *names: str) -> int | None:
        """Hash the tables' file paths, sizes and modification times. Return `None` if any table has no files."""
        paths = [self.read(name).inputFiles() for name in names]
        if not all(paths):
            return None
        files_df = self.spark.read.format("binaryFile").load(
            [unquote(path) for path in chain(*paths)]
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def copy_into(self, version: StoreVersion, name: str) -> None:
        """Snapshot a table into `version`, or create it empty if missing. Folder-based tables are shallow-cloned."""
        if name not in self:
            version.adopt(name, [], SCHEMAS[name])
        elif self._namespace:
            version.replace(name, self.read(name))
        else:
            version.adopt(name, self._paths(name), SCHEMAS[name])

    def _paths(self, name: str) -> list[str]:
        if name in self._published:
            return self._published.paths(name)
        return [f"{self._published.root}/{name}.parquet"]
