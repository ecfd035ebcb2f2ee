"""Raw review exports: tab-separated text files without a header.

Records end in LF or CRLF. Double-quoted fields may contain tabs, line breaks and quotes escaped by
doubling. Undecodable bytes become U+FFFD and empty lines are skipped. Records with too few fields
are padded with nulls, and those with too many are malformed.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from reviewtone.sources import storage
from reviewtone.sources.delimited import DOUBLED_QUOTES, null_if_missing
from reviewtone.sources.tables import DEFAULT_BYTES_PER_BATCH, file_stream_reader

FIELDS = ("sentiment_field", "product_code", "reviewer_code", "headline", "review_text")

_OVERFLOW_COLUMN = "surplus_field"


@dataclass(frozen=True)
class ExportFormat:
    """Export file layout: field names and the positions of the sentiment and text fields.

    Quoted line breaks force each file to be read by a single task. Disable ``multiline`` for
    exports without them so Spark can split large files. The reader fails on lines that exceed
    ``max_fields`` and preallocates memory for that many, so ten times the default makes it slow.
    """

    fields: tuple[str, ...] = FIELDS
    sentiment_position: int = 0
    text_position: int = 4
    encoding: str = "UTF-8"
    header: bool = False
    multiline: bool = True
    max_fields: int = 100_000

    def __post_init__(self) -> None:
        for position in (self.sentiment_position, self.text_position):
            if not 0 <= position < len(self.fields):
                raise ValueError(
                    f"There is no field {position} among {len(self.fields)} fields"
                )

    @property
    def sentiment(self) -> Column:
        return col(self.fields[self.sentiment_position])

    @property
    def text(self) -> Column:
        return col(self.fields[self.text_position])

    @property
    def schema(self) -> str:
        """An all-string DDL schema with an overflow column for detecting malformed records."""
        return ", ".join(
            f"`{name}` string" for name in (*self.fields, _OVERFLOW_COLUMN)
        )

    @property
    def options(self) -> dict[str, str | int]:
        return {
            "sep": "\t",
            **DOUBLED_QUOTES,
            # Auto-detection assumes one line ending style per file and rewrites quoted line breaks.
            "lineSep": "\n",
            "mode": "PERMISSIVE",
            "encoding": self.encoding,
            "header": self.header,
            "multiLine": self.multiline,
            "maxColumns": self.max_fields,
            "recursiveFileLookup": True,
        }


def scan_records(
    spark: SparkSession, path: str, layout: ExportFormat = ExportFormat()
) -> DataFrame:
    """Read all records under ``path``, adding ``source_file`` and ``is_malformed`` columns."""
    storage.require_path(spark, path, "review export")
    return _parse_records(
        spark.read.schema(layout.schema).options(**layout.options).csv(path), layout
    )


def read_records(
    spark: SparkSession, path: str, layout: ExportFormat = ExportFormat()
) -> DataFrame:
    """Read the well-formed records under ``path``. Raises if there are none."""
    records = scan_records(spark, path, layout)
    if _filter_well_formed(records).isEmpty():
        raise no_record_error(path, layout, records.count())
    return _filter_well_formed(records)


def no_record_error(path: str, layout: ExportFormat, n_malformed: int) -> ValueError:
    """Build the error for an export with no well-formed records, including the likely cause."""
    hint = (
        f": all {n_malformed:,} have more than {len(layout.fields)} fields."
        " Declare the others with --fields or ExportFormat.fields"
    )
    return ValueError(
        f"The review export at {path} holds no record{hint if n_malformed else ''}"
    )


def stream_records(
    spark: SparkSession,
    path: str,
    layout: ExportFormat = ExportFormat(),
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream well-formed records from files as they arrive in the folder ``path``."""
    storage.require_path(spark, path, "review export")
    reader = file_stream_reader(spark, layout.schema, bytes_per_batch).options(
        **layout.options
    )
    return _filter_well_formed(_parse_records(reader.csv(path), layout))


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Extract each row's ``file_bytes`` to a path named by ``file_id`` in a new shared folder.

    Executors write directly to mounted storage. Remote storage uses Spark's text writer,
    which is slower because it creates a partition directory per file.
    """
    mount = storage.mounted_path(archive.sparkSession, folder)
    if mount is None:
        text_df = archive.select("file_id", col("file_bytes").cast("string"))
        text_df.write.partitionBy("file_id").text(folder)
        return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not os.path.isdir(mount):
            raise FileNotFoundError(
                f"{mount} is not on a mount that the executors share"
            )
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["file_bytes"]
            ):
                # Readers skip hidden temp files, so failed or retried tasks expose no partial data.
                temp_path = os.path.join(mount, f".{uuid.uuid4().hex}")
                with open(temp_path, "wb") as file:
                    file.write(content.as_py())
                os.replace(temp_path, os.path.join(mount, f"file_id={file_id}.tsv"))
            yield batch.select(["file_id"])

    os.makedirs(mount)
    written_df = archive.select("file_id", "file_bytes").mapInArrow(
        write_files, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def archive_file_id(source_file: Column) -> Column:
    """Extract the original ``file_id`` from the path of a file written by ``unpack_archive``."""
    return regexp_extract(substring_index(source_file, "=", -1), r"\A-?\d+", 0).cast(
        "bigint"
    )


def _parse_records(raw_df: DataFrame, layout: ExportFormat) -> DataFrame:
    first_col, *other_cols = (col(name) for name in raw_df.columns)
    is_empty_crlf_line = first_col.eqNullSafe("\r") & coalesce(*other_cols).isNull()
    return raw_df.filter(~is_empty_crlf_line).select(
        col("_metadata.file_path").alias("source_file"),
        *(
            null_if_missing(_strip_trailing_cr(col(name))).alias(name)
            for name in layout.fields
        ),
        coalesce(col(_OVERFLOW_COLUMN) != "\r", lit(False)).alias("is_malformed"),
    )


def _strip_trailing_cr(column: Column) -> Column:
    return when(column.endswith("\r"), left(column, length(column) - 1)).otherwise(
        column
    )


def _filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(~col("is_malformed")).drop("is_malformed")
