"""Helpers for overriding Spark session config and reading query execution metrics."""

from contextlib import contextmanager


@contextmanager
def session_setting(spark, key: str, value: str):
    """Temporarily set a config key. On exit it resets to its default, not its previous value."""
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def rows_scanned(df) -> int:
    """Count rows output by scan nodes. ``df`` must already have run with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(df, column: str) -> int:
    """Count shuffled rows containing ``column``. ``df`` must already have run with AQE disabled."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
