"""Convert raw sentiment (-1 negative, 0 neutral, 1 positive) to training labels."""

from pyspark.sql import Column
from pyspark.sql.functions import when

_DECIMAL_NUMBER = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def parse_number(field: Column) -> Column:
    """Parse a string as a double, or null if invalid. A plain cast accepts ``1f`` and ``0x1p0``."""
    return when(field.rlike(_DECIMAL_NUMBER), field.try_cast("double"))


def is_neutral(sentiment: Column) -> Column:
    """Return true for neutral sentiment and false otherwise, including for null."""
    return sentiment.eqNullSafe(0)


def binary_label(sentiment: Column) -> Column:
    """Return 1 for positive sentiment and 0 otherwise, including for null and invalid values."""
    return sentiment.eqNullSafe(1).cast("int")
