"""Versioned table storage with atomic multi-table publishing.

Plain Parquet has no transactions, so nothing is overwritten in place. Every write goes to a new
folder, and a numbered JSON manifest, written last, lists the folders that make up each table:

    <root>/<table>/<write id>/part-*.parquet
    <root>/<table>/<write id>/partition=<number>/part-*.parquet     rewritten partitions
    <root>/<table>/<series id>/<number>/part-*.parquet              appended batches
    <root>/_versions/00000007.json      a published version
    <root>/_versions/00000008.draft     a draft version, not visible to readers

A failed job leaves the last published version unchanged.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.session import run_in_parallel, session_settings
from shelfcast.sources import files
from shelfcast.sources.scratch import new_scratch_path

PUBLISHED, DRAFT = ".json", ".draft"

# Opening a file costs more than writing a small partition, so limit AQE coalescing to spread writes across all cores.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class StoreVersion:
    """A snapshot of the store's tables, plus the writes staged for the next version.

    Writes are visible through this object immediately, and to other readers after `publish`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version_number: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.notes = notes
        self._number = version_number
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The names of the tables in this version."""
        return list(self._tables)

    def paths(self, name: str, partitions: Collection[int] | None = None) -> list[str]:
        """Return a table's data paths, optionally pruned to the given partitions."""
        if name not in self:
            raise FileNotFoundError(
                f"No table '{name}' has been published under {self.root}"
            )
        table = self._tables[name]
        partition_folders = {
            int(partition_id): folder
            for partition_id, folder in table.get("partitions", {}).items()
        }
        folders = table["folders"] + [
            partition_folders[n]
            for n in (partition_folders if partitions is None else partitions)
            if n in partition_folders
        ]
        if append_log := table.get("appended"):
            folders += [
                f"{append_log['folder']}/{n}"
                for n in range(append_log["count"])
                if n not in append_log["abandoned"]
            ]
        return table.get("adopted", []) + [
            f"{self.root}/{folder}" for folder in folders
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        paths = self.paths(name, partitions)
        table = self._tables[name]
        return self.spark.read.load(
            paths, table["format"], StructType.fromJson(table["schema"])
        )

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Replace an entire table by writing `df` to a new folder."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.save(f"{self.root}/{folder}", file_format)
        self._tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [folder],
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables, writing them in parallel."""
        run_in_parallel(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table. Batch folders are numbered sequentially, so the manifest only needs their count.

        Batch numbers already used by unpublished writes are skipped and recorded as abandoned.
        """
        if name not in self:
            self.adopt(name, [], df.schema)
        table = self._tables[name]
        append_log = table.get(
            "appended",
            {"folder": f"{name}/{uuid.uuid4().hex}", "count": 0, "abandoned": []},
        )
        batch_number = append_log["count"]
        while files.exists(
            self.spark, path := f"{self.root}/{append_log['folder']}/{batch_number}"
        ):
            batch_number += 1
        df.write.parquet(path)
        abandoned = [
            *append_log["abandoned"],
            *range(append_log["count"], batch_number),
        ]
        self._tables[name] = table | {
            "appended": append_log | {"count": batch_number + 1, "abandoned": abandoned}
        }

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        is_clustered: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df`, partitioned by `partition_expr`.

        Partitions that are neither listed nor present in `df` are unchanged. Rows are rebalanced to limit
        the number of files per partition, unless `is_clustered` indicates that they are already co-located.
        """
        if name not in self:
            self.adopt(name, [], df.schema)
        folder = f"{name}/{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("partition", partition_expr)
        if not is_clustered:
            partitioned_df = partitioned_df.hint("rebalance", "partition")
        with session_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            partitioned_df.write.partitionBy("partition").parquet(
                f"{self.root}/{folder}"
            )
        partition_folders = dict(self._tables[name].get("partitions", {}))
        for partition_id in partitions:
            partition_folders.pop(str(partition_id), None)
        for entry in files.list_names(self.spark, f"{self.root}/{folder}"):
            if entry.startswith("partition="):
                partition_folders[entry.removeprefix("partition=")] = (
                    f"{folder}/{entry}"
                )
        self._tables[name] = self._tables[name] | {"partitions": partition_folders}

    def narrow(self, name: str, schema: StructType) -> None:
        """Restrict a table's read schema to the columns in `schema`, without rewriting its files."""
        self._tables[name] = self._tables[name] | {"schema": schema.jsonValue()}

    def copy(self, name: str, new_name: str) -> None:
        """Shallow-clone a table as `new_name`. Later changes to the source don't affect the clone."""
        self._tables[new_name] = dict(self._tables[name])

    def drop(self, name: str) -> None:
        """Drop a table from this version. Its files are retained for other versions that reference them."""
        self._tables.pop(name, None)

    def adopt(self, name: str, paths: Sequence[str], schema: StructType) -> None:
        """Register existing Parquet files as a table. Files are immutable, so no data needs to be copied."""
        qualified_paths = [files.qualify_path(self.spark, path) for path in paths]
        self._tables[name] = {
            "format": "parquet",
            "schema": schema.jsonValue(),
            "folders": [],
            "adopted": qualified_paths,
        }

    def save_draft(self) -> None:
        """Save the staged writes in a draft manifest so that a restarted job can resume from them."""
        self._write_manifest(DRAFT)

    def publish(self) -> None:
        """Atomically make all staged writes visible to readers."""
        self._write_manifest(PUBLISHED)

    def _write_manifest(self, suffix: str) -> None:
        path = f"{self.root}/_versions/{self._number + 1:08d}{suffix}"
        files.create_text_atomically(
            self.spark, path, json.dumps({"notes": self.notes, "tables": self._tables})
        )
        self._number += 1


class Store:
    """A folder of published tables that supports a single writer at a time.

    If `root` is omitted, a temporary scratch folder is used, which doesn't outlive the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "output")).rstrip("/")

    def current(self) -> StoreVersion:
        """Return the latest published version, or an empty version if nothing has been published."""
        manifests = self._manifests()
        published = [name for name in manifests if name.endswith(PUBLISHED)]
        return self._load(published[-1] if published else None, manifests)

    def unfinished(self) -> StoreVersion | None:
        """Return the draft saved by an interrupted job, or `None` if the latest manifest is not a draft."""
        manifests = self._manifests()
        return (
            self._load(manifests[-1], manifests)
            if manifests and manifests[-1].endswith(DRAFT)
            else None
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published version."""
        return self.current().read(name)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace and publish a single table, then read it back."""
        version = self.current()
        version.replace(name, df)
        version.publish()
        return version.read(name)

    def create_missing(self, schemas: Mapping[str, StructType]) -> None:
        """Publish any missing tables as empty tables so that they can be read immediately."""
        version = self.current()
        missing = [name for name in schemas if name not in version]
        for name in missing:
            version.adopt(name, [], schemas[name])
        if missing:
            version.publish()

    def _manifests(self) -> list[str]:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return sorted(name for name in names if name.endswith((PUBLISHED, DRAFT)))

    def _load(self, manifest: str | None, manifests: list[str]) -> StoreVersion:
        content = {"tables": {}, "notes": {}}
        if manifest:
            content = json.loads(
                files.read_text(self.spark, f"{self.root}/_versions/{manifest}")
            )
        latest_version_number = int(manifests[-1].split(".")[0]) if manifests else 0
        return StoreVersion(
            self.spark,
            self.root,
            latest_version_number,
            content["tables"],
            content["notes"],
        )
