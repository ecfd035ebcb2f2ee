"""Simple, unoptimized reference implementations for validating the library's results."""

import csv
import io
import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np

from reviewtone.sources.delimited import MISSING_MARKERS
from tests.support.compare import read_parquet_rows

csv.field_size_limit(2**30)


def words(raw_text: str | None) -> list[str]:
    """Tokenize text using the default cleaning rules."""
    return re.findall("[a-z]+", re.sub("<[^>]+>", "", raw_text or "").lower())


def unicode_words(text: str | None) -> list[str]:
    """Tokenize text after lowercasing, NFKD normalization and accent stripping."""
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    return re.findall(
        r"\w+", "".join(c for c in decomposed if not unicodedata.combining(c))
    )


def terms(
    tokens: list[str], stop_words=(), longest: int = 1, shortest: int = 1
) -> list[str]:
    """Build n-grams after removing single-character tokens and stop words."""
    filtered = [token for token in tokens if len(token) > 1 and token not in stop_words]
    ngram_sizes = range(shortest, longest + 1)
    return [
        " ".join(filtered[i : i + n])
        for n in ngram_sizes
        for i in range(len(filtered) - n + 1)
    ]


def vocabulary(
    documents: list[list[str]], max_features: int = 5000
) -> dict[str, tuple[int, int, float]]:
    """Return each term's document frequency, collection frequency and IDF, in index order."""
    n = len(documents)
    cf = Counter(term for document in documents for term in document)
    df = Counter(term for document in documents for term in set(document))
    eligible = [term for term in cf if 2 <= df[term] <= 0.95 * n]
    selected = sorted(
        sorted(eligible, key=lambda term: (-cf[term], term))[:max_features]
    )
    return {
        term: (df[term], cf[term], 1 + math.log((1 + n) / (1 + df[term])))
        for term in selected
    }


class TfidfMatrix:
    """Sparse TF-IDF matrix with a trailing column of ones for the intercept."""

    def __init__(self, documents: list[list[str]], idf: dict[str, float]) -> None:
        index = {term: position for position, term in enumerate(idf)}
        entries = []
        for row, document in enumerate(documents):
            counts = Counter(term for term in document if term in idf)
            tfidf = {
                term: (1 + math.log(tf)) * idf[term] for term, tf in counts.items()
            }
            norm = math.hypot(*tfidf.values())
            entries += [
                (row, index[term], weight / norm) for term, weight in tfidf.items()
            ]
            entries.append((row, len(idf), 1.0))
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.width = len(idf) + 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self.rows, self.values * w[self.columns]) for w in weights]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(self.columns, self.values * r[self.rows]) for r in residuals]
        )


@dataclass
class ReferenceSolution:
    """Exact logistic regression solution; the last weight of each row is the intercept."""

    idf: dict[str, float]
    weights: np.ndarray
    objective: float

    def probabilities(self, documents: list[list[str]]) -> np.ndarray:
        """Return one row of probabilities per class (positive class only for binary models)."""
        return _margins_to_probabilities(
            TfidfMatrix(documents, self.idf).times(self.weights)
        )

    def p_positive(self, documents: list[list[str]]) -> list[float]:
        return self.probabilities(documents)[0].tolist()

    def coefficients(self) -> dict[str, float]:
        return dict(zip([*self.idf, "(intercept)"], self.weights[0].tolist()))


def fit(
    documents, labels, c: float = 1.0, max_features: int = 5000, idf=None
) -> ReferenceSolution:
    """Minimize ``c * summed log loss + |coefficients|^2 / 2`` by Newton's method."""
    if idf is None:
        idf = {
            term: stats[2]
            for term, stats in vocabulary(documents, max_features).items()
        }
    matrix = TfidfMatrix(documents, idf)
    classes = sorted(set(labels))
    target_classes = classes[1:] if len(classes) == 2 else classes
    targets = np.array(
        [[label == cls for label in labels] for cls in target_classes], dtype=float
    )
    penalty_mask = np.arange(matrix.width) < len(idf)
    weights = np.zeros((len(targets), matrix.width))

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        weighted = p * matrix.times(direction)
        return (
            c * matrix.transposed_times(weighted - p * weighted.sum(axis=0))
            + penalty_mask * direction
        )

    for _ in range(50):
        p = _margins_to_probabilities(matrix.times(weights))
        gradient = c * matrix.transposed_times(p - targets) + penalty_mask * weights
        if np.abs(gradient).max() < 1e-9:
            p_true = (
                np.abs(1 - targets - p)
                if len(classes) == 2
                else (p * targets).sum(axis=0)
            )
            objective = (
                -c * np.log(p_true).sum() + ((penalty_mask * weights) ** 2).sum() / 2
            )
            return ReferenceSolution(idf, weights, objective)
        weights -= _conjugate_gradients(apply_hessian, gradient)
    raise AssertionError("The brute-force fit did not converge")


def can_fit(documents, labels) -> bool:
    """Return whether the data has exactly two classes and a non-empty vocabulary."""
    return len(set(labels)) == 2 and bool(vocabulary(documents))


def auc(labels, scores) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    signs = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float(signs.mean() + 1) / 2 if signs.size else None


def compute_metrics(
    solution: ReferenceSolution, documents, labels
) -> tuple[float, float | None, float]:
    """Return accuracy, AUC and mean log loss."""
    p = np.array(solution.p_positive(documents))
    y = np.array(labels)
    loss = -np.log(np.where(y == 1, p, 1 - p)).mean()
    return float(((p > 0.5) == y).mean()), auc(y, p.round(9)), float(loss)


def parse_export(content: bytes) -> tuple[list[tuple], int]:
    """Parse a raw TSV export and return its valid records and malformed record count."""
    text = io.StringIO(content.decode("utf-8", "replace"), newline="")
    rows = [fields for fields in csv.reader(text, delimiter="\t") if fields]
    records = [
        tuple(
            None if field in MISSING_MARKERS else field
            for field in (fields + [""] * 5)[:5]
        )
        for fields in rows
        if len(fields) <= 5
    ]
    return records, len(rows) - len(records)


def export_examples(data_dir) -> list[tuple[int, int, str]]:
    """Return the file ID, label and cleaned text of each usable raw export record."""
    examples = []
    for file in read_parquet_rows(data_dir, "review_files"):
        for raw_sentiment, *_, text in parse_export(file["file_bytes"])[0]:
            try:
                sentiment = float(raw_sentiment)
            except (TypeError, ValueError):
                sentiment = None
            if sentiment != 0 and words(text):
                examples.append(
                    (file["file_id"], int(sentiment == 1), " ".join(words(text)))
                )
    return examples


def stop_list(data_dir, *names: str) -> set[str]:
    return {
        row["word"]
        for row in read_parquet_rows(data_dir, "stop_words")
        if row["list_name"] in names
    }


def labelled_reviews(data_dir) -> list[dict]:
    """Load non-neutral reviews with at least one token, adding ``label`` and ``terms``."""
    stop_words = stop_list(data_dir, "vectorizer")
    return [
        row | {"label": int(row["sentiment"] == 1), "terms": terms(tokens, stop_words)}
        for row in read_parquet_rows(data_dir, "reviews")
        if row["sentiment"] != 0 and (tokens := words(row["review_text"]))
    ]


def load_processed_split(
    data_dir, split_name: str, stop_words=None, longest: int = 1
) -> list[dict]:
    """Load the valid processed reviews in a split, adding ``label`` and ``terms``."""
    if stop_words is None:
        stop_words = stop_list(data_dir, "vectorizer")
    rows = []
    for row in read_parquet_rows(data_dir, "processed_reviews"):
        text = row["cleaned_text"]
        if (
            row["split_name"] == split_name
            and text is not None
            and row["sentiment"] in (0, 1)
        ):
            ngrams = terms(re.findall("[a-z]+", text.lower()), stop_words, longest)
            rows.append(row | {"label": row["sentiment"], "terms": ngrams})
    return rows


def examples(rows: list[dict]) -> tuple[list[list[str]], list[int]]:
    """Split rows into parallel lists of terms and labels."""
    return [row["terms"] for row in rows], [row["label"] for row in rows]


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    if len(margins) == 1:
        return 1 / (1 + np.exp(-margins))
    return np.exp(margins) / np.exp(margins).sum(axis=0)


def _conjugate_gradients(matvec, rhs: np.ndarray) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (squared_norm := (residual**2).sum()) > 1e-8 * (rhs**2).sum():
        product = matvec(direction)
        step = squared_norm / (direction * product).sum()
        solution += step * direction
        residual -= step * product
        direction = residual + (residual**2).sum() / squared_norm * direction
    return solution
