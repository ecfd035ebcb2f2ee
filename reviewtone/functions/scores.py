"""Column expressions derived from predicted probabilities. Null probabilities give null results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, forall, greatest, log, rint, when

# User-facing class names, confidence bands with their lower bounds, and the error message for
# text that cannot be scored.
CLASS_NAMES = {0: "Negative", 1: "Positive"}
CONFIDENCE_BANDS = {
    "Very High": 0.9,
    "High": 0.75,
    "Moderate": 0.6,
    "Low": float("-inf"),
}
EMPTY_TEXT_ERROR = (
    "Text is empty after preprocessing. Please enter more substantive text."
)

_MIN_PROBABILITY = 1e-15


def predicted_label(p_positive: Column) -> Column:
    """Return 1 if the positive-class probability is strictly greater than 0.5, otherwise 0."""
    return (p_positive > 0.5).cast("int")


def confidence(p_positive: Column) -> Column:
    """Return the probability of the predicted class."""
    return greatest(p_positive, 1 - p_positive)


def confidence_band(value: Column) -> Column:
    """Return the highest confidence band whose threshold ``value`` meets."""
    return coalesce(
        *(
            when(value >= threshold, name)
            for name, threshold in CONFIDENCE_BANDS.items()
        )
    )


def score_columns(p_positive: Column) -> dict[str, Column]:
    """Build the scoring output columns. Only ``error`` is populated if the probability is null."""
    prediction = predicted_label(p_positive)
    return {
        "prediction": prediction,
        "sentiment": when(prediction == 1, CLASS_NAMES[1]).when(
            prediction == 0, CLASS_NAMES[0]
        ),
        "p_negative": 1 - p_positive,
        "p_positive": p_positive,
        "confidence": confidence(p_positive),
        "band": confidence_band(confidence(p_positive)),
        "error": when(p_positive.isNull(), EMPTY_TEXT_ERROR),
    }


def logistic(margin: Column) -> Column:
    """Convert a margin to a probability with the sigmoid function."""
    return 1 / (1 + exp(-margin))


def log_loss(label: Column, p_positive: Column) -> Column:
    """Return the negative log probability of the true label, clipped to stay finite."""
    p_true = when(label == 1, p_positive).otherwise(1 - p_positive)
    return -log(when(p_true < _MIN_PROBABILITY, _MIN_PROBABILITY).otherwise(p_true))


def round_for_comparison(value: Column, decimals: int = 9) -> Column:
    """Round a value for comparison so that floating-point noise does not break ties.

    Uses double arithmetic, whereas ``F.round`` converts every value through a decimal string.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def all_finite(values: Column) -> Column:
    """Check that an array is non-null and contains only finite numbers."""
    return values.isNotNull() & forall(values, is_finite)
