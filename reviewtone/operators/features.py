"""Views and summaries of DataFrames whose ``features`` column holds sparse TF-IDF vectors."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    try_divide,
    unwrap_udt,
)

from reviewtone.functions.scores import round_for_comparison
from reviewtone.functions.vectors import sparse_entries
from reviewtone.models.tfidf import TfidfModel
from reviewtone.operators.ranking import top_per_group
from reviewtone.runtime import merge_salt


def explode_features(features_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per sparse vector entry with ``keep_columns``, ``term_index`` and ``weight``."""
    return features_df.select(*keep_columns, inline(sparse_entries(col("features"))))


def with_terms(df: DataFrame, vectorizer: TfidfModel) -> DataFrame:
    """Add ``term`` by joining the vocabulary on ``term_index``."""
    terms_df = vectorizer.term_table(df.sparkSession).select("term_index", "term")
    return df.join(broadcast(terms_df), "term_index")


def matrix_stats(features_df: DataFrame, n_terms: int) -> DataFrame:
    """Compute the feature matrix's shape, nonzero count, all-zero row count and sparsity."""
    nonzero_counts_df = features_df.select(
        size(unwrap_udt("features")["indices"]).alias("filled")
    )
    stats_df = nonzero_counts_df.agg(
        count("*").alias("n_rows"),
        lit(n_terms).cast("bigint").alias("n_terms"),
        coalesce(F.sum("filled"), lit(0)).alias("n_nonzero"),
        count_if(col("filled") == 0).alias("n_zero_rows"),
    )
    density = try_divide("n_nonzero", col("n_rows") * float(n_terms))
    return stats_df.withColumn("sparsity_pct", 100 * (1 - density))


def top_terms_by_mean_weight(
    features_df: DataFrame,
    vectorizer: TfidfModel,
    limit: int = 20,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top terms by mean weight over all of its rows, including zeros."""
    partial_df = features_df.groupBy(*by, merge_salt(features_df.sparkSession)).agg(
        Summarizer.sum(col("features")).alias("sums"), count("*").alias("n")
    )
    weights_df = (
        partial_df.select(
            *by, "n", posexplode(vector_to_array("sums")).alias("term_index", "weight")
        )
        .groupBy(*by, "term_index")
        .agg((F.sum("weight") / F.sum("n")).alias("mean_weight"))
        .filter(col("mean_weight") > 0)
    )
    order_by = [round_for_comparison(col("mean_weight")).desc(), "term_index"]
    top_terms_df = top_per_group(weights_df, by, order_by, limit, "term_rank")
    return with_terms(top_terms_df, vectorizer).select(
        *by, "term_rank", "term", "mean_weight"
    )
