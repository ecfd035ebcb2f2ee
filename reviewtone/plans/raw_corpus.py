"""Build a labelled, cleaned train/test corpus from raw review exports."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from reviewtone.functions.labels import binary_label, is_neutral, parse_number
from reviewtone.functions.text import Cleaner
from reviewtone.operators.joins import broadcast_if_small
from reviewtone.operators.splitting import (
    DEFAULT_SEED,
    DEFAULT_TEST_SIZE,
    stratified_split,
    training_quotas,
)
from reviewtone.runtime import (
    run_concurrently,
    get_parallelism,
    create_small_df,
    work_area,
)
from reviewtone.sources.review_files import ExportFormat, no_record_error, scan_records
from reviewtone.sources.split_files import read_split, write_split

# Records from non-splittable files above this size are repartitioned before cleaning.
OVERSIZED_BYTES = 512 * 1024**2


@dataclass(frozen=True)
class SplitSettings:
    """Test fraction and random seed for the train/test split."""

    test_size: float = DEFAULT_TEST_SIZE
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class CorpusReport:
    """Counts of records loaded, dropped at each step and assigned to each split."""

    rows_loaded: int
    rows_malformed: int
    missing_cells: int
    rows_neutral: int
    rows_negative: int
    rows_positive: int
    rows_lost_in_cleaning: int
    train_rows: int
    train_negative: int
    train_positive: int
    test_rows: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the report as a single-row DataFrame."""
        counts = asdict(self)
        return create_small_df(
            spark, [counts.values()], ", ".join(f"{name} bigint" for name in counts)
        )


@dataclass(frozen=True)
class RawCorpus:
    """Loaded exports. ``examples`` has columns ``cleaned_text``, ``label`` and ``split_name``."""

    examples: DataFrame
    report: CorpusReport


def preview_corpus(
    spark: SparkSession,
    input_path: str,
    export_format: ExportFormat = ExportFormat(),
    cleaner: Cleaner = Cleaner(),
    split_settings: SplitSettings = SplitSettings(),
) -> CorpusReport:
    """Compute the corpus report in a single aggregation, without cleaning or persisting data."""
    records_df = _load_labelled_records(spark, input_path, export_format)
    flagged_df = records_df.withColumn(
        "has_words", cleaner.leaves_words(col("raw_text"))
    )
    return _build_corpus_report(flagged_df, input_path, export_format, split_settings)


@contextmanager
def load_raw_corpus(
    spark: SparkSession,
    input_path: str,
    export_format: ExportFormat = ExportFormat(),
    cleaner: Cleaner = Cleaner(),
    split_settings: SplitSettings = SplitSettings(),
) -> Iterator[RawCorpus]:
    """Parse, clean and materialize the exports in one stage, then yield the split corpus.

    The corpus is only valid inside the ``with`` block. Records are keyed by their file's content
    hash and their position in that file, so the split is independent of file names and cluster size.
    """
    records_df = _load_labelled_records(spark, input_path, export_format)
    is_oversized = col("file_bytes") > OVERSIZED_BYTES
    row_id = monotonically_increasing_id()
    indexed_df = records_df.withColumn("row", row_id)
    if export_format.multiline and not records_df.filter(is_oversized).isEmpty():
        oversized_df = records_df.filter(is_oversized).withColumn("row", row_id)
        regular_df = records_df.filter(~is_oversized).withColumn("row", row_id)
        indexed_df = regular_df.union(
            oversized_df.repartition(get_parallelism(spark), "row")
        )
    cleaned_df = (
        indexed_df.withColumn("cleaned_text", cleaner.clean(col("raw_text")))
        .withColumns(
            {"has_words": col("cleaned_text") != "", "digest": xxhash64("raw_text")}
        )
        .drop("raw_text", "file_bytes")
    )

    with work_area(spark, "corpus") as staging:
        staged_df = staging.store(cleaned_df, "records")
        report, offsets_df = run_concurrently(
            spark,
            lambda: _build_corpus_report(
                staged_df, input_path, export_format, split_settings
            ),
            lambda: broadcast_if_small(
                staging.store(_compute_block_offsets(staged_df), "blocks")
            ),
        )
        keyed_df = staged_df.filter("has_words").join(
            offsets_df, ["file", "block_start"]
        )
        keyed_df = keyed_df.withColumn("position", col("row") - col("origin"))
        id_columns = ["file_digest", "file_copy", "position"]
        split_df = stratified_split(
            keyed_df, id_columns, split_settings.test_size, split_settings.seed
        )
        yield RawCorpus(split_df.select("cleaned_text", "label", "split_name"), report)


def export_split(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    export_format: ExportFormat = ExportFormat(),
    cleaner: Cleaner = Cleaner(),
    split_settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Convert raw exports to ``train.csv`` and ``test.csv`` for later training and evaluation.

    Returns row counts per split and label, computed from the written files.
    """
    with load_raw_corpus(
        spark, input_path, export_format, cleaner, split_settings
    ) as corpus:
        paths = write_split(corpus.examples, output_folder, ["cleaned_text", "label"])
    exported_df = read_split(spark, *paths, "cleaned_text string, label int")
    return exported_df.groupBy("split_name", "label").agg(count("*").alias("n_rows"))


def _load_labelled_records(
    spark: SparkSession, input_path: str, export_format: ExportFormat
) -> DataFrame:
    """Load all records with file block metadata. Malformed or neutral ones get null label and text."""
    sentiment = parse_number(export_format.sentiment)
    is_labelled = ~col("is_malformed") & ~is_neutral(sentiment)
    return scan_records(spark, input_path, export_format).select(
        xxhash64("source_file").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_size").alias("file_bytes"),
        "is_malformed",
        sum(col(name).isNull().cast("int") for name in export_format.fields).alias(
            "missing_cells"
        ),
        when(is_labelled, binary_label(sentiment)).alias("label"),
        when(is_labelled, export_format.text).alias("raw_text"),
    )


def _compute_block_offsets(records_df: DataFrame) -> DataFrame:
    """Compute each block's file key and the offset that maps ``row`` to a position in the file."""
    blocks_df = records_df.groupBy("file", "block_start").agg(
        F.min("row").alias("first"),
        count("*").alias("n"),
        bit_xor("digest").alias("digest"),
    )
    file_window = Window.partitionBy("file")
    preceding_rows = F.sum("n").over(file_window.orderBy("block_start")) - col("n")
    digest = xxhash64(bit_xor("digest").over(file_window), F.sum("n").over(file_window))
    offsets_df = blocks_df.withColumns(
        {"origin": col("first") - preceding_rows, "file_digest": digest}
    )
    copy_rank = dense_rank().over(Window.partitionBy("file_digest").orderBy("file"))
    return offsets_df.select(
        "file", "block_start", "origin", "file_digest", copy_rank.alias("file_copy")
    )


def _build_corpus_report(
    records_df: DataFrame,
    input_path: str,
    export_format: ExportFormat,
    split_settings: SplitSettings,
) -> CorpusReport:
    grouped = records_df.groupBy("is_malformed", "label", "has_words")
    n_malformed = 0
    missing_cells = 0
    loaded_counts = Counter()
    usable_counts = Counter()
    for row in grouped.agg(
        count("*").alias("n"), F.sum("missing_cells").alias("cells")
    ).collect():
        if row.is_malformed:
            n_malformed += row.n
            continue
        missing_cells += row.cells
        loaded_counts[row.label] += row.n
        if row.has_words:
            usable_counts[row.label] += row.n
    if not loaded_counts:
        raise no_record_error(input_path, export_format, n_malformed)

    train_counts = Counter(training_quotas(usable_counts, split_settings.test_size))
    return CorpusReport(
        rows_loaded=loaded_counts.total(),
        rows_malformed=n_malformed,
        missing_cells=missing_cells,
        rows_neutral=loaded_counts[None],
        rows_negative=loaded_counts[0],
        rows_positive=loaded_counts[1],
        rows_lost_in_cleaning=loaded_counts[0]
        + loaded_counts[1]
        - usable_counts.total(),
        train_rows=train_counts.total(),
        train_negative=train_counts[0],
        train_positive=train_counts[1],
        test_rows=usable_counts.total() - train_counts.total(),
    )
