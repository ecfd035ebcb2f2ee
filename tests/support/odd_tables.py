"""Generate small tables covering the edge cases the library must handle.

All data is synthetic, including the reviews, corrupted bytes and malformed log entries.
"""

import random
from datetime import datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "doubles": pa.list_(pa.float64()),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us"),
}
SCHEMAS = {
    "reviews": "review_id bigint, sentiment int, product_id bigint, review_text string,"
    " posted_at timestamp",
    "review_files": "file_id bigint, arrived_at timestamp, file_bytes binary",
    "processed_reviews": "doc_id bigint, split_name string, cleaned_text string, sentiment int",
    "review_changes": "change_id bigint, review_id bigint, is_deleted boolean, sentiment int,"
    " product_id bigint, review_text string, changed_at timestamp",
    "products": "product_id bigint, category string",
    "score_requests": "request_id bigint, product_id bigint, review_text string,"
    " sent_at timestamp, received_at timestamp",
    "request_labels": "label_id bigint, request_id bigint, sentiment int, labelled_at timestamp",
    "prediction_log": "prediction_id bigint, run_name string, true_label int, prediction int,"
    " probabilities doubles, logged_at timestamp",
    "saved_models": "model_name string, intercept double, saved_at timestamp",
    "model_terms": "model_name string, term string, idf double, coefficient double",
    "stop_words": "list_name string, word string",
    "documents": "doc_id bigint, text string",
}

POSITIVE_WORDS = ["good", "great", "tasty", "sturdy", "lovely"]
NEGATIVE_WORDS = ["bad", "awful", "stale", "flimsy", "leaky"]
NEUTRAL_WORDS = [
    "mug",
    "tea",
    "lid",
    "box",
    "ok",
    "kettle",
    "the",
    "not",
    "it",
    "is",
    "a",
    "very",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12345 !!!",
    "<p></p>",
    "<b>good</b>",
    "Great<br />taste",
    "a < b and c > d",
    "x <> y <3 good <unclosed",
    "<<<<a>> <\nspans lines\n> bad",
    "fish &amp; chips, isn't it",
    "Café café CRÈME ﬁne ｇｏｏｄ x² ™",
    "İ İT KETTLE",
    "K",
    "很好用 плохой ΟΔΟΣ",
    "\U0001f44d good\U0001f44dmug",
    " good 　mug\x1f\x85lid​tea ",
    "The THE the, not Not",
    "zzz unheard",
    "NA",
    "null",
    'a "quoted", text\nwith lines\r\n and outer spaces ',
    "snap_fit 3b \\ back\\slash\x00nul",
    "good " * 3000 + "awful",
]
NEW_YEAR = datetime(2025, 1, 1)


def write_table(data_dir, table_name: str, rows, file_name: str | None = None) -> None:
    """Write rows as a Parquet table, or add a file to the table if ``file_name`` is given."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _TYPES[type_name]) for column, type_name in fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = data_dir / f"{table_name}.parquet"
    if file_name is None:
        pq.write_table(table, path)
        return
    # Write atomically so a running stream never reads a partial file.
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / ".draft")
    (path / ".draft").rename(path / f"{file_name}.parquet")


def write_edge_case_tables(data_dir, **overrides) -> None:
    """Write all edge-case tables, replacing the rows of those named in ``overrides``."""
    for table_name, rows in (generate_edge_case_rows() | overrides).items():
        write_table(data_dir, table_name, rows)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for all tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "reviews": _reviews(rng),
        "review_files": _review_files(rng),
        "processed_reviews": _processed_reviews(rng),
        "review_changes": _review_changes(rng),
        "products": [
            (1, "tea"),
            (2, "tea"),
            (3, "tools"),
            (4, None),
            (5, "lonely"),
            (9, "unsold"),
        ],
        "score_requests": _score_requests(rng),
        "request_labels": _request_labels(rng),
        "prediction_log": _prediction_log(rng),
        "saved_models": [
            ("baseline", 0.0, NEW_YEAR + timedelta(hours=6)),
            ("Zealous", 1.5, NEW_YEAR + timedelta(hours=30)),
            ("careful", -0.5, NEW_YEAR + timedelta(hours=30)),
            ("termless", 0.25, NEW_YEAR + timedelta(hours=60)),
        ],
        "model_terms": _model_terms(rng),
        "stop_words": [
            ("cleaning", word) for word in ("the", "not", "a", "isn't", "it", "the")
        ]
        + [("vectorizer", word) for word in ("the", "not", "is", "very")],
        "documents": list(
            enumerate(EDGE_CASE_TEXTS * 2 + [_random_text(rng, 1) for _ in range(20)])
        ),
    }


def _random_text(rng: random.Random, sentiment: int | None) -> str:
    word_pool = {
        1: POSITIVE_WORDS * 3 + NEGATIVE_WORDS,
        -1: NEGATIVE_WORDS * 3 + POSITIVE_WORDS,
    }.get(sentiment, NEUTRAL_WORDS)
    words = rng.choices(word_pool, k=rng.randint(1, 3)) + rng.choices(
        NEUTRAL_WORDS, k=4
    )
    return " ".join(rng.sample(words, len(words))).capitalize() + rng.choice(
        [".", "!<br />"]
    )


def _random_or_edge_case_text(rng: random.Random, sentiment: int | None) -> str | None:
    return (
        rng.choice(EDGE_CASE_TEXTS)
        if rng.random() < 0.25
        else _random_text(rng, sentiment)
    )


def _random_sentiment(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 1, 1, -1, -1, -1, 0, 0, None, 5, -2])


def _random_product_id(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 1, 1, 2, 3, 3, 4, 77, None])


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or 1 microsecond before the hour, to test ties and window bounds."""
    return NEW_YEAR + timedelta(
        hours=rng.randrange(72), microseconds=rng.choice([0, 0, -1])
    )


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add random duplicates and many copies of the first row to create skew, then shuffle."""
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _reviews(rng: random.Random) -> list[tuple]:
    contents = [(sentiment, text) for text in EDGE_CASE_TEXTS for sentiment in (1, -1)]
    contents += [(-1, "Lovely mug, good lid.")] * 60
    for _ in range(240):
        sentiment = _random_sentiment(rng)
        contents.append((sentiment, _random_text(rng, sentiment)))
    timestamps = [
        None,
        datetime(2024, 10, 1),
        datetime(2024, 9, 30, 23, 59, 59, 999999),
    ]
    timestamps += [datetime(2024, month, 15) for month in range(1, 13)]
    rows = [
        (review_id, sentiment, _random_product_id(rng), text, rng.choice(timestamps))
        for review_id, (sentiment, text) in enumerate(contents, start=-3)
    ]
    return rows + [
        (2**62, 1, 5, "Good tea", datetime(2023, 12, 31, 23, 30)),
        (2**62 + 1, 1, 6, None, datetime(2023, 2, 1)),
    ]


def _review_files(rng: random.Random) -> list[tuple]:
    def format_field(value: str | None) -> str:
        value = value or ""
        if (
            value.startswith('"')
            or any(c in value for c in "\t\r\n")
            or rng.random() < 0.2
        ):
            return '"' + value.replace('"', '""') + '"'
        return value

    def generate_record() -> str:
        label = rng.choice(
            ["1", "1", "1", "1.0", "-1", "-1", "0", "-0.0", "5", "", "NA", "1f"]
        )
        text = _random_or_edge_case_text(rng, 1 if label in ("1", "1.0") else -1)
        values = [
            label,
            "P1",
            rng.choice(["U7", "#N/A", "  "]),
            rng.choice(EDGE_CASE_TEXTS[:-1]),
        ]
        values = [*values, text, "surplus", "NA"][: rng.choice([5] * 12 + [2, 4, 6, 7])]
        line_ending = rng.choice(["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"])
        return "\t".join(map(format_field, values)) + line_ending

    contents = [
        "".join(generate_record() for _ in range(n_records)).encode()
        for n_records in (150, 60, 1)
    ]
    contents += [
        b"",
        b"\n\r\n\n",
        b"label\tproduct\tauthor\ttitle\ttext\n1\ta\tb\tc\tcaf\xe9 don\x92t\n-1\ta\tb\tc\tno end",
        b'""\n\t\t\t\t\r\n1\ta\tb\tc\td\tNA\n#1\ta "b"\t\\"c\t""""\t"say ""hi"""',
        b"1\ta\tb\tc\tGood mug\n" * 80,
    ]
    return [
        (file_id, NEW_YEAR, content)
        for file_id, content in enumerate(contents, start=-1)
    ]


def _processed_reviews(rng: random.Random) -> list[tuple]:
    rows = [
        (split, text, rng.randrange(2))
        for text in EDGE_CASE_TEXTS
        for split in ("train", "test")
    ]
    for _ in range(260):
        label = rng.choice([1, 1, 1, 1, 1, 0, 0, 0, None, -1])
        split = rng.choice(["train"] * 8 + ["test"] * 3 + ["spare"])
        rows.append((split, _random_text(rng, 1 if label else -1).lower(), label))
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


def _review_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for change_id in range(150):
        review_id = rng.choice([5, rng.randrange(60), rng.randrange(900, 915), 2**62])
        sentiment = _random_sentiment(rng)
        values = (
            False,
            sentiment,
            _random_product_id(rng),
            _random_or_edge_case_text(rng, sentiment),
        )
        if rng.random() < 0.3 or review_id == 2**62:
            values = (True, None, None, None)
        rows.append(
            (change_id, review_id, *values, NEW_YEAR + timedelta(rng.randrange(4)))
        )
    rows += [
        (150 + i, 950 + i, False, 1, 8, "Brandnew word", NEW_YEAR) for i in range(2)
    ]
    return _duplicate_and_shuffle(rng, rows)


def _score_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            request_id,
            _random_product_id(rng),
            _random_or_edge_case_text(rng, 1 if request_id % 2 else -1),
            _random_boundary_timestamp(rng) if rng.random() < 0.9 else None,
            _random_boundary_timestamp(rng),
        )
        for request_id in range(160)
    ]
    return _duplicate_and_shuffle(rng, rows)


def _request_labels(rng: random.Random) -> list[tuple]:
    rows = []
    for label_id in range(220):
        request_id = rng.choice([3, rng.randrange(180), rng.randrange(180)])
        sentiment = rng.choice(
            [1 if request_id % 2 else -1] * 2 + [_random_sentiment(rng)]
        )
        rows.append(
            (label_id, request_id, sentiment, NEW_YEAR + timedelta(rng.randrange(6)))
        )
    return _duplicate_and_shuffle(rng, rows)


def _prediction_log(rng: random.Random) -> list[tuple]:
    nan, inf = float("nan"), float("inf")
    invalid_probs = [
        None,
        [nan, 0.5],
        [0.5, inf],
        [-inf, 0.5],
        [None, 0.5],
        [0.2, None],
    ]
    edge_case_scores = [
        0.0,
        -0.0,
        0.07,
        0.1,
        0.29,
        0.5,
        0.57,
        0.6,
        0.75,
        0.9,
        1.0,
        -0.2,
        1.3,
    ]
    runs = {
        "smooth": (300, [0, 1], lambda y: [0.5, (rng.random() + 0.3 * y) / 1.3]),
        "tied": (120, [0, 1, None, 2], lambda y: [0.1, rng.choice(edge_case_scores)]),
        "bunched": (
            80,
            [0, 1],
            lambda y: [0.5, 0.5 + 1e-12 * (rng.randrange(40) + 10 * y)],
        ),
        "perfect": (40, [0, 1], lambda y: [0.5, (rng.random() + y) / 2]),
        "constant": (20, [0, 1], lambda y: [0.3, 0.7]),
        "one_class": (10, [1], lambda y: [0.1, rng.random()]),
        "broken": (
            60,
            [0, 1],
            lambda y: rng.choice([*invalid_probs, [0.4, rng.random()]]),
        ),
        "ragged": (
            40,
            [0, 1],
            lambda y: [rng.random() for _ in range(rng.choice([2, 3]))],
        ),
        "some_empty": (30, [0, 1], lambda y: rng.choice([[], [0.5, rng.random()]])),
        "three_way": (
            90,
            [0, 1, 2],
            lambda y: [rng.random() + (c == y) / 3 for c in range(3)],
        ),
        "class_absent": (30, [0, 2], lambda y: [rng.random() for _ in range(3)]),
        "unscored": (15, [-1, 0, 10], lambda y: None),
        "unlabelled": (5, [None], lambda y: [0.4, 0.6]),
        "single": (1, [0], lambda y: [1.0]),
    }
    rows, ids = [], count()
    for run_name, (n_rows, labels, generate_probs) in runs.items():
        for label in rng.choices(labels, k=n_rows):
            prediction = (
                label
                if run_name == "perfect"
                else rng.choice([label, label, 0, 1, None])
            )
            rows.append(
                (
                    next(ids),
                    run_name,
                    label,
                    prediction,
                    generate_probs(label),
                    _random_boundary_timestamp(rng),
                )
            )
    return rows


def _model_terms(rng: random.Random) -> list[tuple]:
    polarities = (
        dict.fromkeys(POSITIVE_WORDS, 1)
        | dict.fromkeys(NEGATIVE_WORDS, -1)
        | {"mug": 0, "kettle": -0.1}
    )
    rows = [
        (
            model_name,
            term,
            rng.choice([1.5, 2.0, 3.25]),
            polarity * rng.choice([1.0, 2.0, 3.5]),
        )
        for model_name in ("baseline", "Zealous", "careful")
        for term, polarity in polarities.items()
        if model_name == "baseline" or rng.random() < 0.7
    ]
    return [*rows, ("careful", "tea", 2.0, 0.5), ("unreleased", "tea", 1.0, -0.0)]
