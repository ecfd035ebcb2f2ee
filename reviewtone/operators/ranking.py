"""Top-N rows per group, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_N_SALT_BUCKETS = 64


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order``, ranked from 1 in ``rank_column``.

    Up to ``windowGroupLimitThreshold``, Spark applies the per-group limit in each task before the
    shuffle. For larger limits, each group is first salted and limited per salt bucket.
    """
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")

    def rank_and_limit(input_df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        return input_df.withColumn(rank_column, row_number).filter(
            col(rank_column) <= limit
        )

    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not by:
        df = df.orderBy(*order).limit(limit)
    elif limit > threshold:
        df = rank_and_limit(df, *by, pmod(xxhash64(*df.columns), lit(_N_SALT_BUCKETS)))
    return rank_and_limit(df, *by)
