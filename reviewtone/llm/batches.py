"""Helpers for applying Arrow functions to text in size-limited slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 1024**2

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Two slices, minus headroom for the row that pushes a batch over its limit.
BATCH_BYTES = 2 * SLICE_BYTES - 256 * 1024

Columns = dict[str, pa.Array | np.ndarray | list]


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing nulls with ``""`` and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name clashes with internal columns."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split strings into balanced slices exceeding ``limit`` bytes by at most their last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    total_bytes = max(int(sizes.sum()), 1)
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total_bytes // limit) // total_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the session's Arrow batch size unless it is already configured.

    The default allows 64 MB batches, and the JVM and the Python worker each hold several copies.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of rows holding about ``limit`` bytes in column ``by``."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[by], limit):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), output_schema)

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` and return the results as a struct column."""
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def process_texts(texts: pa.Array) -> pa.Array:
        results = (func(texts[row_slice]) for row_slice in slice_by_bytes(texts))
        batches = [
            pa.RecordBatch.from_pydict(columns, output_schema) for columns in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    return process_texts(sanitize_text(text))
