"""Streaming sentiment scoring for incoming requests."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reviewtone.functions.scores import predicted_label, score_columns
from reviewtone.functions.text import has_words, strip_tags
from reviewtone.functions.vectors import constant_array
from reviewtone.models.sentiment import (
    SentimentModel,
    batch_models,
    p_positive_by_choice,
)
from reviewtone.runtime import cached
from reviewtone.sources.registry import ModelRegistry, Release
from reviewtone.streaming.runner import (
    StreamOptions,
    append_to_table,
    start_foreach_batch,
    deduplicate_stream,
    read_output,
)


class RequestScoring:
    """Appends one scored row per request, including error rows, to the ``scores`` table."""

    _SCHEMA = (
        "request_id bigint, prediction int, sentiment string, p_negative double, p_positive double,"
        " confidence double, band string, error string"
    )

    def __init__(self, spark: SparkSession, folder: str, model: SentimentModel) -> None:
        self.spark = spark
        self.folder = folder
        self.model = model
        self.path = f"{folder}/scores"

    def start(
        self, requests: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        scored = score_and_deduplicate(requests, self.model, "received_at", options)
        columns = score_columns(col("p_positive"))
        output = scored.select(
            "request_id", *(expr.alias(name) for name, expr in columns.items())
        )
        return append_to_table(output, self.path, self.folder, options)

    def read(self) -> DataFrame:
        """Return the requests scored so far."""
        return read_output(self.spark, self.path, self._SCHEMA)


class RolloverScoring:
    """Scores each request with the model that was active when it was received.

    The registry is queried for every micro-batch, so a new release needs no restart. Each
    micro-batch writes its own partition of the ``scores`` table, which is overwritten on replay.
    A micro-batch that spans many releases is scored one group of models at a time.
    """

    _SCHEMA = "request_id bigint, model_name string, p_positive double, prediction int"

    def __init__(
        self, spark: SparkSession, folder: str, registry: ModelRegistry
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.registry = registry
        self.path = f"{folder}/scores"
        self._loaded: dict[Release, SentimentModel] = {}

    def start(
        self, requests: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        projected = requests.select("request_id", "review_text", "received_at")
        deduplicated = deduplicate_stream(
            projected, "request_id", "received_at", options
        )
        return start_foreach_batch(
            deduplicated, self._score_batch, self.folder, options
        )

    def read(self) -> DataFrame:
        """Return the requests scored so far."""
        return read_output(self.spark, self.path, self._SCHEMA)

    def _score_batch(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            received_ts = unix_micros("received_at")
            model_name = col("model_name")
            min_ts, max_ts = batch_df.agg(
                F.min(received_ts), F.max(received_ts)
            ).first()
            releases = [] if min_ts is None else self.registry.in_force(min_ts, max_ts)
            requests = with_active_model(batch_df, releases)
            required_names = set(requests.agg(collect_set(model_name)).first()[0])
            models = (
                (release, self._loaded.get(release) or self.registry.model_of(release))
                for release in releases
                if release.name in required_names
            )
            for group_index, model_group in enumerate(batch_models(models)):
                self._loaded = model_group
                # The first group also handles requests received before any release.
                in_group = model_name.isin(
                    [release.name for release in model_group]
                ) | (model_name.isNull() & (group_index == 0))
                p_positive = self._p_positive().alias("p_positive")
                scored = requests.filter(in_group).select(
                    "request_id", model_name, p_positive
                )
                output = scored.withColumn(
                    "prediction", predicted_label(col("p_positive"))
                )
                writer = output.write.mode("append" if group_index else "overwrite")
                writer.parquet(f"{self.path}/batch={version}")

    def _p_positive(self) -> Column:
        text = col("review_text")
        model_name = col("model_name")
        position = array_position(
            lit([release.name for release in self._loaded]), model_name
        )
        model_index = coalesce(position - 1, lit(0))
        p_positive = p_positive_by_choice(
            list(self._loaded.values()), strip_tags(text), model_index
        )
        return when(model_name.isNotNull() & has_words(text), p_positive)


def score_and_deduplicate(
    requests: DataFrame,
    model: SentimentModel,
    time_column: str,
    options: StreamOptions,
    *extra_columns: str,
) -> DataFrame:
    """Return deduplicated requests with ``p_positive``, scoring first to avoid shuffling text."""
    p_positive = model.p_positive(col("review_text")).alias("p_positive")
    scored = requests.select("request_id", time_column, *extra_columns, p_positive)
    return deduplicate_stream(scored, "request_id", time_column, options)


def with_active_model(requests: DataFrame, releases: Sequence[Release]) -> DataFrame:
    """Add ``model_name``, the name of the latest release as of ``received_at``.

    Ties are broken by ascending name. The lookup uses binary search, so frequent releases add
    little overhead.
    """
    names_by_ts = {}
    for release in sorted(releases, key=lambda r: (r.saved_at, r.name)):
        names_by_ts.setdefault(release.saved_micros, release.name)
    if not names_by_ts:
        return requests.withColumn("model_name", lit(None).cast("string"))
    bucketizer = Bucketizer(
        splits=[-math.inf, *names_by_ts, math.inf], inputCol="micros", outputCol="era"
    )
    bucketed = bucketizer.transform(
        requests.withColumn("micros", unix_micros("received_at"))
    )
    model_name = constant_array([None, *names_by_ts.values()], "string")[
        col("era").cast("int")
    ]
    return bucketed.select(*requests.columns, model_name.alias("model_name"))
