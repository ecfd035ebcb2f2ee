"""Tests that Python workers receive every row, in batches of bounded size."""

import pytest
from pyspark.sql.functions import lit, repeat

from reviewtone.llm.batches import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_slices,
)
from tests.support.sessions import session_setting

N_TEXTS, TEXT_BYTES = 400, 100_000


@pytest.mark.parametrize(
    ("limit", "most"), [(SLICE_BYTES, SLICE_BYTES), (2**40, 2 * SLICE_BYTES)]
)
def test_slice_and_batch_sizes_are_bounded(spark, limit, most):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text = repeat(lit("x"), TEXT_BYTES).alias("text")
    texts = spark.range(N_TEXTS, numPartitions=1).select(text)
    row_counts = map_slices(
        texts, lambda batch: {"n": [len(batch)]}, "n bigint", limit=limit
    )
    sizes = [row.n for row in row_counts.collect()]
    assert sum(sizes) == N_TEXTS and 0.9 * most < max(sizes) * TEXT_BYTES <= most


def test_preserves_user_configured_batch_size(spark):
    with session_setting(spark, BATCH_BYTES_CONFIG_KEY, "32m"):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
