"""Read and write a processed train/test split as UTF-8 CSV files with headers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from reviewtone.operators.preparation import require_columns
from reviewtone.operators.splitting import TEST, TRAIN, side
from reviewtone.runtime import run_concurrently
from reviewtone.sources import storage
from reviewtone.sources.delimited import DOUBLED_QUOTES, null_if_missing

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    **DOUBLED_QUOTES,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep files small, since each multiline CSV file is read by a single task.
_ROWS_PER_FILE = 250_000


def write_split(df: DataFrame, folder: str, columns: Sequence[str]) -> tuple[str, str]:
    """Write ``columns`` of both splits in overwrite mode and return the train and test paths."""

    def write(split_name: str) -> str:
        path = f"{folder}/{split_name}.csv"
        writer = side(df, split_name).select(*columns).write.mode("overwrite")
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)
        return path

    return tuple(
        run_concurrently(df.sparkSession, partial(write, TRAIN), partial(write, TEST))
    )


def read_split(
    spark: SparkSession, train_path: str, test_path: str, schema: str
) -> DataFrame:
    """Read and union the train and test sets, returning the ``schema`` columns and ``split_name``.

    Columns are matched by header name, in any order. Raises if a set or a column is missing.
    """
    expected_schema = StructType.fromDDL(schema)
    storage.require_path(spark, train_path, "train set")
    storage.require_path(spark, test_path, "test set")

    def read(split_name: str, path: str) -> DataFrame:
        header_df = spark.read.options(**_CSV_OPTIONS).csv(path)
        require_columns(header_df, *expected_schema.names)
        reader = spark.read.schema(header_df.schema).options(**_CSV_OPTIONS)
        df = reader.csv(path, multiLine=True, enforceSchema=False)
        return df.select(
            *map(_cast_field, expected_schema), lit(split_name).alias("split_name")
        )

    train_df, test_df = run_concurrently(
        spark, partial(read, TRAIN, train_path), partial(read, TEST, test_path)
    )
    return train_df.unionByName(test_df)


def _cast_field(field: StructField) -> Column:
    value = null_if_missing(col(field.name))
    if isinstance(field.dataType, IntegralType):
        # Dataframe libraries write 1 as "1.0" when a column contains missing values.
        value = regexp_replace(value, r"\.0*\z", "")
    if field.dataType != StringType():
        value = value.try_cast(field.dataType)
    return value.alias(field.name)
