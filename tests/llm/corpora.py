"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from reviewtone.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\tthree",
    "1234 !?",
    "It's ΟΔΟΣ İstanbul é   x  y\x00z \x1c \x85",
    "日本語のテキスト 😀",
    "a" * 30_000,
    "long text goes on and on " * 8000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score verdict ids row key node root text_key stays toxic weight length start block terms term
    key_0 fingerprint findings segment message part count
""".split()


def documents(spark, texts, ids=None):
    """Create a multi-partition ``doc_id``/``text`` DataFrame with conflicting extra columns."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df).repartition(3)


def make_edge_case_documents(spark):
    """Return ``(df, ids, texts)`` for the edge-case texts, a duplicate row and a null-ID row."""
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "no id here"]
    return documents(spark, texts, ids), ids, texts


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, n_words: int, vocab_size: int = 300) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 5000)
    return words
