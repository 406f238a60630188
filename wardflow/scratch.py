"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardflow import filesystem
from wardflow.session import defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a result is materialised. By default, Spark keeps them
# until garbage collection triggers a cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wardflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/wardflow/{label}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint for reuse without recomputation."""
    shared_folder(rows.sparkSession)
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return rows.select("*").checkpoint()


def write_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Write ``rows`` with one bucket per shuffle partition, so joins on ``key`` don't shuffle them.

    Spark supports bucketed writes only through the catalog, so this creates an external table
    and drops it immediately, leaving the files in place.
    """
    spark = rows.sparkSession
    table_name = f"wardflow_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame and reads it back. The files are deleted on exit.

    Use this instead of ``checkpointed`` for iterative joins: a checkpoint inherits the planner's
    size estimate, which multiplies with every join, while a written table reports its actual size.
    """
    folder = new_scratch_path(spark, "staging")

    def stage(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid4().hex}"
        with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield stage
    finally:
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
