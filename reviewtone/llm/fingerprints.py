"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of words, each weighted by its count. Two texts agree in a sample with a probability
equal to their generalised Jaccard similarity: the summed smaller counts over the summed larger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reviewtone.llm.batches import sanitize_text

N_SAMPLES = 32

_DIGITS_PER_SAMPLE = 8
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_fingerprints(
    rows: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: Column | str = "text",
    n_samples: int = N_SAMPLES,
) -> DataFrame:
    """One row per distinct value of ``keys``, null included, with the ``fingerprint`` of its text.

    It has eight hex digits per sample. Words are lower-cased and end at ASCII characters other than
    letters and digits; a text that is null or has none has the empty fingerprint. Rows that share a
    key count as one text with each word's highest count, so repeated rows change nothing.

    Words are counted within their row, so only the samples are shuffled, and not even those if the
    rows are already partitioned by one of the keys.
    """
    names = [f"key_{index}" for index in range(len(keys))]
    words = array_remove(split(lower(sanitize_text(text)), _WORD_SEPARATOR), "")
    # Each of these steps is a generator, which keeps the optimizer from repeating it in the next.
    hashed = sort_array(transform(words, lambda word: xxhash64(word)))
    listed = rows.select(*keys, explode(array(hashed))).toDF(*names, "terms")
    starts = listed.select(
        "*", explode(array(_run_starts(col("terms")))).alias("starts")
    )
    runs = starts.select("*", posexplode_outer("starts").alias("run", "start"))

    end = coalesce(get("starts", col("run") + 1), size("terms"))
    weighted = runs.select(
        *names,
        get("terms", col("start")).alias("term"),
        (end - col("start")).cast("double").alias("weight"),
    )
    samples = [
        F.min(_weighted_minhash_rank(col("term"), col("weight"), index))
        for index in range(n_samples)
    ]
    digits = transform(array_compact(array(*samples)), _hex_digits)
    return (
        weighted.groupBy(*names).agg(array_join(digits, "")).toDF(*keys, "fingerprint")
    )


def likeness(first: Column | str, second: Column | str) -> Column:
    """The share of samples in which two fingerprints agree; 1 if both are empty."""
    one_sample = lit(f".{{{_DIGITS_PER_SAMPLE}}}")
    left, right = (regexp_extract_all(side, one_sample, 0) for side in (first, second))
    agree = zip_with(left, right, lambda one, other: one.eqNullSafe(other))
    n_samples = size(agree)
    n_equal = size(array_remove(agree, False))
    return when(n_samples == 0, 1.0).otherwise(n_equal / n_samples)


def _run_starts(terms: Column) -> Column:
    """The places at which a sorted array has a new value."""
    places = transform(
        terms, lambda term, i: when(~term.eqNullSafe(get(terms, i - 1)), i)
    )
    return array_compact(places)


def _weighted_minhash_rank(term: Column, weight: Column, sample: int) -> Column:
    """Ioffe's ``a = c / (y * exp(r))``, whose minimum over the terms picks the sample.

    With uniform u1 to u4, ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)`` are Gamma(2, 1), and
    ``beta = -ln(u1) / r`` is uniform and independent of them. Then ``t = floor(ln(weight) / r +
    beta)`` and ``a = c * u2 * (u1 * u2) ** t``. Mostly t is 0, which needs no logarithm to see.
    As ``a`` follows from the term and t, and differs between them, it also identifies the sample.
    """
    u1, u2, u3, u4 = (_uniform(term, 4 * sample + draw) for draw in range(4))
    level = floor(log(u1 / weight) / log(u1 * u2))
    return (
        -log(u3 * u4) * u2 * when(weight * u2 < 1, 1.0).otherwise(F.pow(u1 * u2, level))
    )


def _uniform(term: Column, draw: int) -> Column:
    """A number strictly between 0 and 1 that depends only on the term and the draw."""
    return (shiftrightunsigned(xxhash64(lit(draw), term), 12) + 0.5) * 2.0**-52


def _hex_digits(rank: Column) -> Column:
    high_bits = shiftrightunsigned(xxhash64(rank), 64 - 4 * _DIGITS_PER_SAMPLE)
    return lower(lpad(F.hex(high_bits), _DIGITS_PER_SAMPLE, "0"))
