"""L2-regularized logistic regression, fitted in distributed passes over all rows.

The objective is ``c * (summed log loss) + |coefficients|^2 / 2`` on unstandardized features, with
an unpenalized intercept. More than two classes are fitted jointly, as a multinomial model.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from reviewtone.functions.vectors import class_probabilities
from reviewtone.models.objective import Objective, cached_objective
from reviewtone.models.solver import Position
from reviewtone.runtime import checkpoint, collect_bounded

logger = logging.getLogger(__name__)

MAX_CLASSES = 100

# The solver's estimated distance to the optimum ignores interactions between rare features,
# so it must be below the tolerance by this factor.
_SAFETY_FACTOR = 1000


class SingleClassError(ValueError):
    """Raised when the training data contains fewer than two classes."""

    def __init__(self, classes: Sequence[int]) -> None:
        super().__init__(
            f"Training needs at least two classes, but the rows hold {list(classes)}"
        )


@dataclass(frozen=True, eq=False)
class LinearClassifier:
    """A fitted linear classifier for sparse vectors.

    ``coefficients`` has one row per class, in the order of ``classes``. A binary model has a single
    row, for the second class. ``objective_history`` records the objective value at the start and
    after each iteration, and is empty for loaded models. ``converged`` indicates whether the fit
    reached the optimum.
    """

    coefficients: np.ndarray
    intercepts: np.ndarray
    classes: tuple[int, ...] = (0, 1)
    objective_history: tuple[float, ...] = ()
    converged: bool = True

    @classmethod
    def binary(
        cls, coefficients: Sequence[float], intercept: float
    ) -> "LinearClassifier":
        """Create a binary classifier for the labels 0 and 1."""
        return cls(
            np.array([coefficients], dtype=float), np.array([intercept], dtype=float)
        )

    def require_classes(self, classes: Iterable[int]) -> None:
        """Raise ``ValueError`` unless the classifier was trained on all of ``classes``."""
        if missing := set(classes) - set(self.classes):
            raise ValueError(f"There are no training rows of class {min(missing)}")

    def probabilities(self, features: Column) -> Column:
        """Return an array of class probabilities, in the order of ``classes``."""
        return class_probabilities(features, self.coefficients, self.intercepts)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, ``confidence`` and ``prediction``, computed from ``features``.

        The prediction is the most probable class, with ties going to the lowest label. The
        confidence is the probability of that class.
        """
        scored = df.withColumn("probabilities", self.probabilities(col("features")))
        max_probability = array_max("probabilities")
        position = array_position("probabilities", max_probability).cast("int")
        prediction = element_at(lit(list(self.classes)), position)
        return scored.withColumns(
            {"confidence": max_probability, "prediction": prediction}
        )


@dataclass(frozen=True)
class LogisticTrainer:
    """A logistic regression trainer. A smaller ``c`` means stronger regularization.

    ``tolerance`` applies to the weights, so it is independent of the row count: a fit has converged
    when an approximate Newton step would change every weight by far less than the tolerance.
    """

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if self.c <= 0 or self.max_iterations < 1:
            raise ValueError("c and max_iterations must be positive")

    def fit(self, df: DataFrame, n_features: int) -> LinearClassifier:
        """Fit on the columns ``features`` and ``label``; labels may be any integers.

        The examples are checkpointed, so after an executor failure they are reread rather than
        recomputed from text.
        """
        examples = checkpoint(df.select("features", "label"))
        return self.fit_stored(examples, n_features, class_sizes(examples))

    def fit_stored(
        self, examples: DataFrame, n_features: int, class_counts: Mapping[int, int]
    ) -> LinearClassifier:
        """Fit on already materialized examples, given the row count of each class."""
        *_, (_, classifier) = self.fit_in_legs(
            examples, n_features, class_counts, self.max_iterations
        )
        return classifier

    def fit_in_legs(
        self,
        examples: DataFrame,
        n_features: int,
        class_counts: Mapping[int, int],
        iterations_per_round: int,
        initial_model: LinearClassifier | None = None,
    ) -> Iterator[tuple[Position, LinearClassifier]]:
        """Fit in rounds, yielding the solver state and the classifier after each round.

        Starts from zero coefficients or warm-starts from ``initial_model``. Rounds share the cached
        examples and the solver state, so resuming needs no extra pass over the data.
        """
        classes = tuple(sorted(class_counts))
        state = None
        n_completed = 0
        with cached_objective(examples, n_features, class_counts, self.c) as objective:
            if initial_model is not None and initial_model.classes == classes:
                weights = np.column_stack(
                    [initial_model.coefficients, initial_model.intercepts]
                )
                state = Position.at(objective, weights)
            while n_completed < self.max_iterations:
                iterations = min(
                    iterations_per_round, self.max_iterations - n_completed
                )
                state = self.solve(objective, iterations, state)
                weights, converged = state.point.weights, self._is_optimal(state)
                classifier = LinearClassifier(
                    weights[:, :-1], weights[:, -1], classes, state.history, converged
                )
                yield state, classifier
                if converged:
                    return
                n_previous, n_completed = n_completed, len(state.history) - 1
                if n_completed == n_previous:
                    break
        logger.warning("The fit did not converge in %d iterations", n_completed)

    def solve(
        self, objective: Objective, iterations: int, initial_state: Position | None
    ) -> Position:
        """Run up to ``iterations`` steps from ``initial_state`` or from zero coefficients.

        Stops early if the solver converges or cannot make progress.
        """
        state = initial_state or Position.at(objective, objective.prior_weights())
        for _ in range(iterations):
            if self._is_optimal(state) or not (next_state := state.advanced(objective)):
                break
            state = next_state
        return state

    def _is_optimal(self, state: Position) -> bool:
        return state.distance * _SAFETY_FACTOR <= self.tolerance


def class_sizes(examples: DataFrame) -> dict[int, int]:
    """Count the rows per ``label``. Raises if a label is null or there are under two classes."""
    class_counts = dict(
        collect_bounded(examples.groupBy("label").count(), MAX_CLASSES, "classes")
    )
    if None in class_counts:
        raise ValueError(f"{class_counts[None]} training rows have no label")
    if len(class_counts) < 2:
        raise SingleClassError(sorted(class_counts))
    return class_counts
