"""Model interpretation: coefficient summaries and per-row feature contributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from reviewtone.functions.scores import round_for_comparison
from reviewtone.functions.vectors import constant_array, sparse_entries
from reviewtone.operators.ranking import top_per_group


def strongest_terms(
    coefficients_df: DataFrame, limit: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``term`` values with the highest and lowest ``coefficient`` in each group.

    Coefficients are not filtered by sign, so in a small model a term can appear in both rankings.
    """
    directions_df = coefficients_df.withColumn(
        "direction", explode(lit(["positive", "negative"]))
    )
    coefficient = col("coefficient")
    strength = when(col("direction") == "positive", coefficient).otherwise(-coefficient)
    order_by = [strength.desc(), "term"]
    top_terms_df = top_per_group(
        directions_df, [*by, "direction"], order_by, limit, "term_rank"
    )
    return top_terms_df.select(*by, "direction", "term_rank", "term", "coefficient")


def coefficient_summary(
    coefficients_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean, max and min absolute coefficient, and the stddev of the signed values."""
    magnitude = F.abs("coefficient")
    return coefficients_df.groupBy(*by).agg(
        count("*").alias("n_terms"),
        avg(magnitude).alias("mean_abs"),
        F.max(magnitude).alias("max_abs"),
        F.min(magnitude).alias("min_abs"),
        stddev_pop("coefficient").alias("std_signed"),
    )


def with_odds_ratio(coefficients_df: DataFrame) -> DataFrame:
    """Add ``odds_ratio``, the odds multiplier for a one-unit increase in a term's weight."""
    return coefficients_df.withColumn("odds_ratio", exp("coefficient"))


def top_contributions(
    features_df: DataFrame,
    id_column: str,
    coefficients: Sequence[float],
    limit: int = 3,
) -> DataFrame:
    """Return the ``features`` entries with the largest absolute contribution to each row's score.

    Entries are ranked within each row, so no shuffle is needed.
    """
    coefficient_array = constant_array(coefficients, "double")

    def to_sortable_entry(entry: Column) -> Column:
        contribution = entry["weight"] * coefficient_array[entry["term_index"]]
        return struct(
            (-round_for_comparison(F.abs(contribution))).alias("weakness"),
            entry["term_index"].alias("term_index"),
            contribution.alias("contribution"),
        )

    top_entries = F.slice(
        sort_array(transform(sparse_entries(col("features")), to_sortable_entry)),
        1,
        limit,
    )
    return features_df.select(
        id_column, posexplode(top_entries).alias("position", "entry")
    ).select(
        id_column,
        (col("position") + 1).alias("term_rank"),
        "entry.term_index",
        "entry.contribution",
    )
