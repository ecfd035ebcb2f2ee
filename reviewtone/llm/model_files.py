"""Save and load fitted corpus filters, so that a model can be reused across datasets.

Each model is a single-row Parquet table: any tool can inspect it, and loading runs no stored code.
Saving never overwrites, and fails if the path exists.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reviewtone.llm.language import LanguageModel
from reviewtone.llm.lexicon import Lexicon
from reviewtone.llm.segments import ExtremeValues
from reviewtone.llm.toxicity import ToxicityModel
from reviewtone.runtime import create_small_df
from reviewtone.sources.tables import read_parquet

_LANGUAGE_MODEL_SCHEMA = """
    languages array<string>, embeddings array<array<float>>, weights array<array<double>>,
    sharpness double, half_length double
"""
_TOXICITY_MODEL_SCHEMA = """
    terms array<string>, log_odds array<double>, other double, stem_length int,
    decay double, scale double, intercept double, slope double, max_e_value double
"""


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a language model with its calibration."""
    matrices = (list(model.embeddings), list(model.weights))
    _save(
        spark,
        (model.languages, *matrices, model.sharpness, model.half_length),
        _LANGUAGE_MODEL_SCHEMA,
        path,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model. Its predictions are identical to the fitted model's."""
    languages, embeddings, weights, *calibration = _load(
        spark, _LANGUAGE_MODEL_SCHEMA, path
    )
    matrices = (np.array(embeddings, np.float32), np.array(weights))
    return LanguageModel(tuple(languages), *matrices, *calibration)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a toxicity model with its lexicon and both calibrations."""
    lexicon, null_model = model.lexicon, model.chance
    row = (
        *(
            lexicon.terms.to_pylist(),
            lexicon.log_odds,
            lexicon.other,
            lexicon.stem_length,
        ),
        *(
            null_model.decay,
            null_model.scale,
            model.intercept,
            model.slope,
            model.max_e_value,
        ),
    )
    _save(spark, row, _TOXICITY_MODEL_SCHEMA, path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a toxicity model. Its scores and passages are identical to the fitted model's."""
    terms, log_odds, oov_log_odds, stem_length, decay, scale, *params = _load(
        spark, _TOXICITY_MODEL_SCHEMA, path
    )
    lexicon = Lexicon(
        pa.array(terms, pa.string()), np.array(log_odds), oov_log_odds, stem_length
    )
    return ToxicityModel(lexicon, ExtremeValues(decay, scale), *params)


def _save(spark: SparkSession, row: tuple, schema: str, path: str) -> None:
    create_small_df(spark, [row], schema).write.parquet(path)


def _load(spark: SparkSession, schema: str, path: str) -> list:
    """Return the values of the single row at ``path``. Raise if the columns or row count differ."""
    df = read_parquet(spark, path)
    columns = StructType.fromDDL(schema).names
    rows = df.limit(2).toArrow().to_pylist() if df.columns == columns else []
    if len(rows) != 1:
        raise ValueError(
            f"{path} is no such model: expected one row of {', '.join(columns)}"
        )
    return list(rows[0].values())
