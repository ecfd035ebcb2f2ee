"""Shared quoting and missing-value handling for TSV and CSV files."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Quotes within a quoted field are escaped by doubling. With the default charToEscapeQuoteEscaping,
# the reader would drop NUL characters.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Missing-value markers written by spreadsheets, databases and dataframe libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(column: Column) -> Column:
    """Replace exact matches of a missing-value marker with null. Whitespace is not trimmed."""
    return when(~column.isin(*MISSING_MARKERS), column)
