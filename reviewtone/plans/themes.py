"""Discover issues shared across products by clustering their negative reviews."""

from collections.abc import Collection

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    unwrap_udt,
)

from reviewtone.functions.terms import Analyzer
from reviewtone.functions.text import strip_tags
from reviewtone.models.sentiment import SentimentModel
from reviewtone.models.tfidf import EmptyVocabularyError, TfidfModel, TfidfVectorizer
from reviewtone.operators.products import complaints
from reviewtone.operators.ranking import top_per_group
from reviewtone.operators.vocabulary import VocabularyRules, is_term
from reviewtone.runtime import StagingArea, create_small_df, work_area
from reviewtone.sources.tables import write_table

NO_THEME = 0

# Thresholds that separate issue terms from product terms: the minimum lift in complaints relative
# to other reviews, and the minimum z-score against the frequency expected by chance.
_MIN_LIFT = 2
_MIN_Z_SCORE = 2


def discover_themes(
    reviews_df: DataFrame,
    model: SentimentModel,
    stop_words: Collection[str],
    output_folder: str,
    n_themes: int = 12,
    top_n: int = 5,
) -> DataFrame:
    """Cluster all reviews that ``model`` scores negative, using spherical k-means on issue terms.

    Writes each review's theme to ``assignments``. Returns the ``themes`` table with each theme's
    size, most distinctive ``terms`` and ``top_products`` by review count (both comma-separated).
    Complaints without any issue terms are assigned to theme 0, which has no terms.
    """
    spark = reviews_df.sparkSession
    text = strip_tags(col("review_text")).alias("text")
    with work_area(spark, "themes") as staging:
        negative_df = complaints(reviews_df, model).select(
            "review_id", "product_id", text
        )
        complaints_df = staging.store(negative_df, "complaints")
        try:
            vectorizer = _fit_issue_vectorizer(
                complaints_df, reviews_df.select(text), tuple(stop_words), staging
            )
        except EmptyVocabularyError:
            clustered_df, terms = (
                complaints_df.withColumn("theme_id", lit(NO_THEME)),
                [],
            )
        else:
            clustered_df, terms = _cluster_reviews(
                complaints_df, vectorizer, n_themes, top_n, staging
            )
        columns = ("review_id", "product_id", "theme_id")
        assignments_df = write_table(
            clustered_df.select(*columns), output_folder, "assignments"
        )

    product_counts_df = assignments_df.groupBy("theme_id", "product_id").count()
    sizes_df = product_counts_df.groupBy("theme_id").agg(
        F.sum("count").alias("n_reviews"), count("product_id").alias("n_products")
    )
    order_by = [desc("count"), "product_id"]
    ranked_df = top_per_group(
        product_counts_df.dropna(), ["theme_id"], order_by, top_n, "place"
    )
    sorted_ids = sort_array(collect_list(struct("place", "product_id")))["product_id"]
    top_products_df = ranked_df.groupBy("theme_id").agg(
        array_join(sorted_ids.cast("array<string>"), ",").alias("top_products")
    )
    terms_df = create_small_df(
        spark, enumerate(["", *terms], NO_THEME), "theme_id int, terms string"
    )
    themes_df = (
        sizes_df.join(terms_df, "theme_id")
        .join(top_products_df, "theme_id", "left")
        .fillna("")
    )
    return write_table(themes_df, output_folder, "themes")


def _fit_issue_vectorizer(
    complaints_df: DataFrame,
    reviews_df: DataFrame,
    stop_words: tuple[str, ...],
    staging: StagingArea,
) -> TfidfModel:
    vectorizer = TfidfVectorizer(Analyzer(stop_words), VocabularyRules(max_df=1.0))
    totals_df = vectorizer.count(reviews_df).select("term", col("df").alias("overall"))
    counts_df = staging.store(
        vectorizer.count(complaints_df).join(totals_df, "term"), "counts"
    )
    n_complaints, n_reviews = counts_df.filter(~is_term()).select(
        "df", "overall"
    ).first() or (0, 1)

    complaint_rate = n_complaints / n_reviews
    doc_freq = col("df")
    expected = complaint_rate * col("overall")
    has_min_lift = (
        doc_freq * (1 - complaint_rate)
        >= _MIN_LIFT * (col("overall") - doc_freq) * complaint_rate
    )
    is_significant = doc_freq >= expected + _MIN_Z_SCORE * sqrt(
        expected * (1 - complaint_rate)
    )
    return vectorizer.fit_counts(
        counts_df.filter(~is_term() | (has_min_lift & is_significant))
    )


def _cluster_reviews(
    complaints_df: DataFrame,
    vectorizer: TfidfModel,
    n_themes: int,
    n_terms: int,
    staging: StagingArea,
) -> tuple[DataFrame, list[str]]:
    """Return the reviews with their ``theme_id``, and the top terms per theme starting at theme 1."""
    features_df = staging.store(
        vectorizer.transform(complaints_df).drop("text"), "features"
    )
    has_terms = size(unwrap_udt("features")["indices"]) > 0
    kmeans_model = KMeans(k=n_themes, distanceMeasure="cosine", seed=0).fit(
        features_df.filter(has_terms)
    )
    predictions_df = kmeans_model.transform(features_df.filter(has_terms))
    clustered_df = predictions_df.unionByName(
        features_df.filter(~has_terms), allowMissingColumns=True
    )

    centroids = np.array(kmeans_model.clusterCenters())
    vocabulary = np.array(vectorizer.terms)
    lifts = centroids - (centroids.sum(axis=0) - centroids) / max(len(centroids) - 1, 1)
    top_indices = [np.argsort(-lift)[:n_terms] for lift in lifts]
    terms = [
        ",".join(vocabulary[idx[lift[idx] > 0]])
        for idx, lift in zip(top_indices, lifts)
    ]
    theme_id = coalesce(col("prediction") + 1, lit(NO_THEME))
    return clustered_df.withColumn("theme_id", theme_id), terms
