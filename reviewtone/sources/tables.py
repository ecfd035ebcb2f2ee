"""Parquet table I/O. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from reviewtone.operators.preparation import require_columns
from reviewtone.runtime import collect_bounded, spread
from reviewtone.sources import storage

# The tables that can be read as streams, with their declared schemas.
STREAM_SCHEMAS = {
    "score_requests": (
        "request_id bigint, product_id bigint, review_text string, sent_at timestamp,"
        " received_at timestamp"
    ),
    "request_labels": "label_id bigint, request_id bigint, sentiment int, labelled_at timestamp",
    "review_changes": (
        "change_id bigint, review_id bigint, is_deleted boolean, sentiment int,"
        " product_id bigint, review_text string, changed_at timestamp"
    ),
    "prediction_log": (
        "prediction_id bigint, run_name string, true_label int, prediction int,"
        " probabilities array<double>, logged_at timestamp"
    ),
}

MAX_STOP_WORDS = 10_000
DEFAULT_BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, interpreting timezone-naive timestamps as UTC."""
    storage.require_path(spark, path, "table")
    df = spark.read.parquet(path)
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in df.schema
    ]
    if fields == df.schema.fields:
        return df
    return spark.read.schema(StructType(fields)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning if needed for expensive text processing."""
    return spread(read_table(spark, data_dir, name))


def file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that processes each file once and limits the bytes per micro-batch."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    storage.require_path(spark, path, "table")
    # The file stream source rejects a single file path but accepts a glob that matches it.
    source = path if storage.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return file_stream_reader(spark, schema, bytes_per_batch).parquet(source)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``STREAM_SCHEMAS`` as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), STREAM_SCHEMAS[name])


def write_table(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a table in overwrite mode and read it back."""
    path = table_path(data_dir, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stop_list(stop_words: DataFrame, *list_names: str) -> tuple[str, ...]:
    """Return the sorted, distinct ``word`` values whose ``list_name`` is in ``list_names``."""
    require_columns(stop_words, "list_name", "word")
    words_df = stop_words.filter(col("list_name").isin(*list_names)).select("word")
    rows = collect_bounded(words_df, MAX_STOP_WORDS, "stop words")
    return tuple(sorted({row.word for row in rows}))
