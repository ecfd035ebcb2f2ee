"""Batch jobs that apply a saved model to a table of raw texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.functions.text import strip_tags
from reviewtone.models.sentiment import SentimentModel
from reviewtone.models.tfidf import TfidfModel
from reviewtone.operators.preparation import require_columns
from reviewtone.runtime import spread
from reviewtone.sources.model_files import load_model
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import read_parquet, write_table


def open_model(
    spark: SparkSession, location: str, name: str | None = None
) -> SentimentModel:
    """Load a model from a folder or, if ``name`` is given, from the registry at that location."""
    return (
        ModelRegistry(spark, location).model(name)
        if name
        else load_model(spark, location)
    )


def score_table(
    spark: SparkSession,
    input_path: str,
    model_location: str,
    output_folder: str,
    model_name: str | None = None,
    id_column: str = "review_id",
    text_column: str = "review_text",
) -> DataFrame:
    """Score every row of a Parquet table and overwrite the ``scores`` table with the results.

    Rows whose text is empty after cleaning are kept, with an error instead of scores.
    """
    model = open_model(spark, model_location, model_name)
    texts_df = spread(read_parquet(spark, input_path))
    return write_table(
        model.score(texts_df, id_column, text_column), output_folder, "scores"
    )


def write_feature_table(
    texts_df: DataFrame,
    vectorizer: TfidfModel,
    output_folder: str,
    id_column: str = "review_id",
    text_column: str = "review_text",
) -> DataFrame:
    """Write one sparse vector per text to the ``features`` table, including all-zero vectors."""
    require_columns(texts_df, id_column, text_column)
    vector = vectorizer.vector(strip_tags(col(text_column)))
    return write_table(
        texts_df.select(id_column, vector.alias("features")), output_folder, "features"
    )
