"""Helpers for running safely on a cluster: shared storage, caching and bounded collection."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtone.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 8
_MERGE_SALT_BUCKETS = 512


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reviewtone-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet for column and partition pruning."""
    return StagingArea(shared_folder(df.sparkSession)).store(df, prefix, partition_by)


@dataclass(frozen=True)
class StagingArea:
    """A location in the shared folder for a job's intermediate tables."""

    folder: str

    def store(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` to a new Parquet table and read it back."""
        path = f"{self.folder}/{prefix}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_area(spark: SparkSession, prefix: str) -> Iterator[StagingArea]:
    """Yield a staging area that is deleted on exit. Results must be stored outside it."""
    with storage.temporary_folder(spark, shared_folder(spark), prefix) as folder:
        yield StagingArea(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit, unless the caller has already cached it."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def merge_salt(spark: SparkSession) -> Column:
    """Return a salt grouping key for aggregations with large partial results, such as sketches.

    Without salting, a single task would merge the partial results from every task of a large scan.
    """
    return (
        spark_partition_id() % min(get_parallelism(spark), _MERGE_SALT_BUCKETS)
    ).alias("lane")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive text processing.

    A large input already has more partitions than cores and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_cores / 2 < num_partitions <= 2 * num_cores:
        # Parquet row groups cannot be split, so most partitions of a mid-sized file may be empty.
        num_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions <= num_cores / 2 else df


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, using ``explode`` to stop Spark recomputing it for each filter."""
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Too many {description}: at most {limit:,} are supported")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows via Arrow, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
