"""Tables that are published together atomically, so readers never see partial results.

Spark writes every result to a new sub-folder. A small versioned manifest, written last, lists
the sub-folders that make up each table::

    gold/_manifests/0000000007.json
    gold/dim_department/<write id>/part-*.parquet
    gold/dim_patient/<write id>/part=current/part-*.parquet

A table is the union of the rows in its folders. A run that fails before writing its manifest
leaves only unreferenced files. Files are never overwritten or deleted, so a reader's snapshot
stays valid indefinitely. Each table folder supports one writer at a time.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from wardflow import filesystem
from wardflow.operators.align import SchemaMismatchError, compare_schemas
from wardflow.schemas import select_fields
from wardflow.sources.tables import FILE_FORMATS, empty_table


class ConcurrentPublishError(RuntimeError):
    """Another writer published to the folder after this one had opened it."""


class PartitionSpec(NamedTuple):
    """A named, low-cardinality partitioning scheme, such as one partition per day."""

    name: str
    value: Column

    @property
    def part(self) -> Column:
        return coalesce(self.value.cast("string"), lit("none"))

    def parts_of(self, df: DataFrame) -> set[str]:
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition becomes one file and a large one is split."""
        return (
            df.withColumn("_part", self.part).hint("rebalance", "_part").drop("_part")
        )

    def gather_scattered(self, df: DataFrame) -> DataFrame:
        """Rebalance only the partitions of a materialised ``df`` that would yield many small files.

        A contiguous partition fills all its tasks except the first and last, so it is not shuffled.
        """
        task_counts = df.groupBy(
            spark_partition_id().alias("task"), self.part.alias("part")
        ).count()
        majority_partition = when(
            2 * F.max("count") > F.sum("count"), max_by("part", "count")
        )
        minority_partitions = array_except(
            collect_list("part"), array(majority_partition)
        )
        fragments = task_counts.groupBy("task").agg(
            explode(minority_partitions).alias("part")
        )
        fragmented = fragments.groupBy("part").count().filter(col("count") > 2)
        is_fragmented = self.part.isin([row.part for row in fragmented.collect()])
        return df.filter(~is_fragmented).union(self.gather(df.filter(is_fragmented)))


def partition_by_day(column: str) -> PartitionSpec:
    return PartitionSpec(f"day of {column}", col(column).cast("date"))


@dataclass
class _TableMetadata:
    columns: dict
    format: str
    folders: dict[str, str] = field(default_factory=dict)
    division: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


class TableFolder:
    """A snapshot of the tables under ``path`` at one version, by default the latest.

    Writes are visible through this instance immediately, and to other readers after ``publish``.
    New tables use ``table_format`` and keep that format. ``stream_progress`` maps each stream id
    to the last batch applied and is published with the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: int | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_format = table_format
        self.version = self._newest_version() if version is None else version
        self.stream_progress: dict[str, int] = {}
        self._tables: dict[str, _TableMetadata] = {}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest(self.version))
            )
            self.stream_progress = manifest["stream_progress"]
            self._tables = {
                name: _TableMetadata(**entry)
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def is_newest(self) -> bool:
        return not filesystem.exists(self.spark, self._manifest(self.version + 1))

    def read(self, name: str, fallback_schema: StructType | None = None) -> DataFrame:
        """Read a table. A missing table raises, or reads as empty if given ``fallback_schema``."""
        if name in self:
            return self._scan(self._tables[name], self._tables[name].folders)
        if fallback_schema is None:
            raise FileNotFoundError(f"no table {name} is published in {self.path}")
        return empty_table(self.spark, fallback_schema)

    def read_parts(
        self,
        name: str,
        division: PartitionSpec,
        partitions: Collection[str],
        fallback_schema: StructType,
    ) -> DataFrame:
        """Read ``partitions``, or the whole table if it is not partitioned by ``division``."""
        if self.parts(name, division) is None:
            return self.read(name, fallback_schema)
        return self._scan(self._tables[name], partitions)

    def parts(self, name: str, division: PartitionSpec) -> set[str] | None:
        """List non-empty partitions, or None if the table is not partitioned by ``division``."""
        table = self._tables.get(name)
        return set(table.folders) if table and table.division == division.name else None

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written table."""
        folders = {"all": self._write(name, df, partition_by)}
        self._tables[name] = _TableMetadata(
            df.schema.jsonValue(), self.format_of(name), folders
        )
        return self.read(name)

    def replace_parts(
        self,
        name: str,
        division: PartitionSpec,
        partitions: Collection[str],
        df: DataFrame,
    ) -> None:
        """Replace the rows that ``read_parts`` returns with ``df``, which may add partitions."""
        retained = (self.parts(name, division) or set()) - set(partitions)
        folders = self._write_parts(name, df, division.part)
        if conflicts := retained & set(folders):
            raise ValueError(
                f"{name}: rows fall in parts that were not read: {sorted(conflicts)}"
            )
        folders |= {
            partition: self._tables[name].folders[partition] for partition in retained
        }
        schema_json = df.schema.jsonValue()
        self._tables[name] = _TableMetadata(
            schema_json, self.format_of(name), folders, division.name
        )

    def adopt(self, name: str, path: str) -> None:
        """Point table ``name`` at the existing table at ``path`` without copying its data."""
        schema = self.spark.read.load(path, self.table_format).schema
        folders = {"all": filesystem.qualify_path(self.spark, path)}
        self._tables[name] = _TableMetadata(
            schema.jsonValue(), self.table_format, folders
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df``. New and missing columns are allowed, but type changes are not."""
        table = self._tables.setdefault(
            name, _TableMetadata(df.schema.jsonValue(), self.table_format)
        )
        schema_diff = compare_schemas(df.schema, table.schema)
        if schema_diff.conflicts:
            raise SchemaMismatchError(f"{name}: {'; '.join(schema_diff.conflicts)}")
        new_fields = select_fields(df.schema, *schema_diff.surplus)
        table.folders[uuid4().hex], table.division = self._write(name, df), None
        table.columns = StructType([*table.schema, *new_fields]).jsonValue()

    def route(
        self, df: DataFrame, target: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables in one pass, routing each row to the table named by ``target``.

        ``columns`` maps each table name to the columns it exposes.
        """
        required_columns = [
            name
            for name in df.columns
            if any(name in cols for cols in columns.values())
        ]
        written = self._write_parts(
            "routed", df.select(*required_columns, target.alias("part")), col("part")
        )
        for name, table_columns in columns.items():
            folders = {"all": written[name]} if name in written else {}
            schema = select_fields(df.schema, *table_columns)
            self._tables[name] = _TableMetadata(
                schema.jsonValue(), self.table_format, folders
            )

    def publish(self) -> int:
        """Atomically commit all pending writes and return the new version number."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps(
            {"tables": tables, "stream_progress": self.stream_progress}
        )
        try:
            filesystem.create_text_file_atomically(
                self.spark, self._manifest(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{self.path} changed during this run"
            ) from error
        self.version += 1
        return self.version

    def locations(self, name: str) -> dict[str, str]:
        """Return the path of each partition of a table."""
        return {
            partition: self._resolve(folder)
            for partition, folder in self._tables[name].folders.items()
        }

    def format_of(self, name: str) -> str:
        return self._tables[name].format if name in self else self.table_format

    def _write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = f"{name}/{uuid4().hex}"
        writer = df.write.format(self.format_of(name)).partitionBy(list(partition_by))
        writer.save(f"{self.path}/{folder}")
        return folder

    def _write_parts(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        folder = self._write(name, df.withColumn("part", partition_expr), ["part"])
        subdirs = filesystem.list_names_descending(
            self.spark, f"{self.path}/{folder}/part=*"
        )
        return {
            subdir.removeprefix("part="): f"{folder}/{subdir}" for subdir in subdirs
        }

    def _scan(self, table: _TableMetadata, partitions: Collection[str]) -> DataFrame:
        paths = [
            self._resolve(folder)
            for partition, folder in table.folders.items()
            if partition in partitions
        ]
        if not paths:
            return empty_table(self.spark, table.schema)
        if table.format in FILE_FORMATS:
            return self.spark.read.load(paths, table.format, table.schema)

        def load_partition(root: str, separator: str, partition: str) -> DataFrame:
            """Load from the write's root and filter, as formats with a transaction log require."""
            df = self.spark.read.load(root, table.format)
            return df.filter(col("part") == partition) if separator else df

        partition_dfs = (load_partition(*path.partition("/part=")) for path in paths)
        df = reduce(lambda left, right: left.unionByName(right, True), partition_dfs)
        return df.select(*table.schema.names)

    def _resolve(self, folder: str) -> str:
        """Return the full path. Managed folders are stored as relative paths, external as URIs."""
        return folder if ":/" in folder else f"{self.path}/{folder}"

    def _manifest(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        names = filesystem.list_names_descending(
            self.spark, f"{self.path}/_manifests/*.json"
        )
        return int(next(names, "0").removesuffix(".json"))


def publish_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Replace one table in a folder, publish it, and return the written table."""
    tables = TableFolder(df.sparkSession, path)
    written = tables.replace(name, df)
    tables.publish()
    return written
