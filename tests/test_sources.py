"""Tests for reading raw exports and for reading and writing train/test split files."""

import random

import pytest

from reviewtone.operators.preparation import drop_incomplete_rows
from reviewtone.queries import loading
from reviewtone.runtime import create_small_df
from reviewtone.sources import storage
from reviewtone.sources.delimited import MISSING_MARKERS
from reviewtone.sources.review_files import ExportFormat, read_records, scan_records
from reviewtone.sources.split_files import read_split, write_split
from tests.support import brute_force
from tests.support.compare import assert_same_rows

# Synthetic export with one line per data quality issue, including a deliberately invalid byte.
DIRTY_EXPORT = (
    b"1\ta\tb\tc\tgood\n"
    b"-1\ta\tb\r\n"
    b"1\ta\tb\tc\tlong\textra\n"
    b"\n"
    b'0\ta\tb\tc\t"say ""hi"" ok"\r\n'
    b"\ta\tb\tc\tNA\r\n"
    b"1\ta\tb\tc\tcaf\xe9\n"
)
SPLIT_SCHEMA = "text string, label int"


def sentiments_and_texts(spark, folder, content, export_format=ExportFormat()):
    (folder / "export.tsv").write_bytes(content)
    records = read_records(spark, str(folder / "export.tsv"), export_format)
    return records.select(export_format.sentiment, export_format.text).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_reads_dirty_export(spark, tmp_path, multiline):
    rows = sentiments_and_texts(
        spark, tmp_path, DIRTY_EXPORT, ExportFormat(multiline=multiline)
    )
    expected = [
        ("1", "good"),
        ("-1", None),
        ("0", 'say "hi" ok'),
        (None, None),
        ("1", "caf�"),
    ]
    assert rows == expected


def test_line_with_too_many_fields_is_flagged_as_malformed(spark, tmp_path):
    (tmp_path / "export.tsv").write_bytes(b"1\ta\n" + b"x\t" * 21_000 + b"x\n-1\tb\n")
    records = scan_records(spark, str(tmp_path)).collect()
    assert [record.is_malformed for record in records] == [False, True, False]


def test_reads_export_with_custom_format(spark, tmp_path):
    export_format = ExportFormat(
        ("body", "stars"), 1, 0, encoding="ISO-8859-1", header=True
    )
    content = b'body\tstars\n"caf\xe9\r\nau lait"\t1\n'
    assert sentiments_and_texts(spark, tmp_path, content, export_format) == [
        ("1", "café\r\nau lait")
    ]


def random_edge_case_strings(rng, count):
    fragments = [*'""",\t\n #\\\'aé\x00\u2028\x85', "\r\n", "NA", "\ufeff"]
    return ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(count)]


def test_random_export_parsing_matches_python_csv_module(spark, tmp_path):
    def format_field(value):
        is_plain = not value.startswith('"') and not set(value) & set("\t\n")
        return (
            value
            if is_plain and rng.random() < 0.7
            else '"' + value.replace('"', '""') + '"'
        )

    rng = random.Random(3)
    lines = [
        "\t".join(map(format_field, random_edge_case_strings(rng, rng.randint(1, 5))))
        + rng.choice(["\n", "\r\n"])
        for _ in range(20_000)
    ]
    content = "".join(["first\n", *lines]).encode()
    (tmp_path / "export.tsv").write_bytes(content)

    records = read_records(spark, str(tmp_path)).drop("source_file").collect()

    for record, expected in zip(
        records, brute_force.parse_export(content)[0], strict=True
    ):
        assert tuple(record) == expected


def test_split_files_round_trip_random_texts(spark, tmp_path):
    texts = [
        *random_edge_case_strings(random.Random(4), 20_000),
        "\r",
        "a\r",
        "\rb",
        "a\rb",
    ]
    rows = [(text, n, "train" if n % 2 else "test") for n, text in enumerate(texts)]
    df = create_small_df(spark, rows, f"{SPLIT_SCHEMA}, split_name string")

    loaded_df = read_split(
        spark, *write_split(df, str(tmp_path), ["text", "label"]), SPLIT_SCHEMA
    )

    for row, (text, *rest) in zip(
        loaded_df.orderBy("label").collect(), rows, strict=True
    ):
        assert tuple(row) == (None if text in MISSING_MARKERS else text, *rest)


def test_rejects_out_of_range_field_position():
    with pytest.raises(ValueError, match="no field 5"):
        ExportFormat(text_position=5)


def test_missing_or_empty_export_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no record"):
        read_records(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no record"):
        sentiments_and_texts(spark, tmp_path, b"\n\r\n1\t2\t3\t4\t5\t6\n")


def test_archive_extracted_to_remote_storage_matches_local(spark, odd_dir, monkeypatch):
    expected = loading.read_review_files(spark, odd_dir).collect()
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    assert_same_rows(loading.read_review_files(spark, odd_dir).collect(), expected)


def test_reads_split_files_from_other_tools(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        b'extra,label,text\r\nx,1.0,"a, b"\r\ny,,nan\r\n'
    )
    (tmp_path / "test.csv").write_bytes(b"text,label\n spaced ,0\n")
    df = read_split(
        spark, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv", SPLIT_SCHEMA
    )
    assert df.collect() == [
        ("a, b", 1, "train"),
        (None, None, "train"),
        (" spaced ", 0, "test"),
    ]


def test_missing_split_file_or_column_raises(spark, tmp_path):
    path = tmp_path / "side.csv"
    path.write_text("text,stars\ngood,1\n")
    with pytest.raises(FileNotFoundError, match="test set"):
        read_split(spark, str(path), f"{tmp_path}/absent.csv", SPLIT_SCHEMA)
    with pytest.raises(ValueError, match="'label'"):
        read_split(spark, str(path), str(path), SPLIT_SCHEMA)
    with pytest.raises(ValueError, match="'body'"):
        drop_incomplete_rows(create_small_df(spark, [], SPLIT_SCHEMA), "body", "label")
