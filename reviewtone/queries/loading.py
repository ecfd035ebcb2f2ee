"""Queries for loading raw exports and processed splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.operators.preparation import ingestion_stats
from reviewtone.plans.raw_corpus import export_split, preview_corpus
from reviewtone.queries import inputs
from reviewtone.runtime import unique_folder_path
from reviewtone.sources.review_files import (
    FIELDS,
    archive_file_id,
    read_records,
    scan_records,
)
from reviewtone.sources.split_files import read_split, write_split
from reviewtone.sources.tables import read_table


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed records from the raw exports, with their source file IDs."""
    records = read_records(spark, inputs.unpack_raw_exports(spark, data_dir))
    return records.select(archive_file_id(col("source_file")).alias("file_id"), *FIELDS)


def raw_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records read, records skipped and missing values per export, including empty files."""
    records = scan_records(spark, inputs.unpack_raw_exports(spark, data_dir))
    profile = ingestion_stats(records, FIELDS, by=["source_file"]).select(
        archive_file_id(col("source_file")).alias("file_id"),
        "n_rows",
        "n_skipped",
        "missing_cells",
        col("missing_sentiment_field").alias("missing_labels"),
        col("missing_review_text").alias("missing_texts"),
    )
    files = read_table(spark, data_dir, "review_files").select("file_id")
    return files.join(profile, "file_id", "left").fillna(0)


def read_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed split to train and test CSV files and read it back."""
    paths = write_split(
        read_table(spark, data_dir, "processed_reviews"),
        unique_folder_path(spark, "split"),
        ["doc_id", "cleaned_text", "sentiment"],
    )
    loaded = read_split(
        spark, *paths, "doc_id bigint, cleaned_text string, sentiment int"
    )
    return loaded.select("doc_id", "split_name", "cleaned_text", "sentiment")


def training_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw records each preprocessing step drops, and the final split sizes."""
    with inputs.staged_exports(spark, data_dir) as export_dir:
        return preview_corpus(spark, export_dir).table(spark)


def prepare_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw exports to train and test CSV files and return row counts per label."""
    with inputs.staged_exports(spark, data_dir) as export_dir:
        return export_split(spark, export_dir, unique_folder_path(spark, "split"))
