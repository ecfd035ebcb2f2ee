"""Change data capture (CDC) operators for review inserts, updates and deletes.

Each change record contains the review's full new state. Changes to the same review are resolved by
the latest ``changed_at``, with the highest ``change_id`` as the tiebreaker, so duplicate and
out-of-order records do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

_ORDER_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each review, using partial aggregation before the shuffle."""
    payload = struct(*(name for name in changes_df.columns if name != "review_id"))
    latest_df = changes_df.groupBy("review_id").agg(
        max_by(payload, struct(*_ORDER_COLUMNS)).alias("winner")
    )
    return latest_df.select("review_id", "winner.*")


def filter_newer_changes(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the changes that are newer than the last change applied to the same review.

    Both inputs must have at most one row per review. The matching ``applied_df`` row is included as
    the ``before`` struct, which is null if there is no match.
    """
    before_df = applied_df.select(
        "review_id", struct(*applied_df.columns).alias("before")
    )
    applied_version = struct(
        *(col("before")[name].alias(name) for name in _ORDER_COLUMNS)
    )
    is_newer = col("before.change_id").isNull() | (
        struct(*_ORDER_COLUMNS) > applied_version
    )
    return latest_df.join(before_df, "review_id", "left").filter(is_newer)
