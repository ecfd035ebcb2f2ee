"""Incremental ingestion of raw exports into the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewtone.functions.labels import parse_number
from reviewtone.functions.text import Cleaner
from reviewtone.operators.preparation import with_binary_label, with_cleaned_text
from reviewtone.runtime import get_parallelism
from reviewtone.sources.review_files import ExportFormat, stream_records
from reviewtone.streaming.runner import StreamOptions, append_to_table, read_output


class CorpusIngest:
    """Appends the labelled, cleaned text of each new file to the ``corpus`` table exactly once."""

    _SCHEMA = "source_file string, label int, cleaned_text string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: ExportFormat = ExportFormat(),
        cleaner: Cleaner = Cleaner(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.cleaner = cleaner
        self.path = f"{folder}/corpus"

    def start(
        self, landing_folder: str, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start streaming from ``landing_folder``, resuming from the checkpoint if one exists."""
        records = stream_records(self.spark, landing_folder, self.layout)
        labelled_df = with_binary_label(records, parse_number(self.layout.sentiment))
        # One task parses each file, however large. Repartition to parallelize the costlier cleaning.
        repartitioned_df = labelled_df.repartition(get_parallelism(self.spark))
        cleaned_df = with_cleaned_text(repartitioned_df, self.layout.text, self.cleaner)
        output_df = cleaned_df.select("source_file", "label", "cleaned_text")
        return append_to_table(output_df, self.path, self.folder, options)

    def read(self) -> DataFrame:
        """Read the corpus ingested so far."""
        return read_output(self.spark, self.path, self._SCHEMA)
