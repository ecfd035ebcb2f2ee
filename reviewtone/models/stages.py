"""Text cleaning and TF-IDF as ``pyspark.ml`` pipeline stages.

These stages let any MLlib estimator use the same features in a ``Pipeline``, be tuned by a
``CrossValidator`` and be saved as a ``PipelineModel``.
"""

from typing import Any

import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewtone.functions.terms import ENGLISH_STOP_WORDS, Analyzer
from reviewtone.functions.text import Cleaner
from reviewtone.models.tfidf import TfidfModel, TfidfVectorizer
from reviewtone.operators.vocabulary import VocabularyRules


def _param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _Stage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    stopWords = _param("stopWords", "words to drop")

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(stopWords=[])
        self._set(**params)


class _AnalyzingStage(_Stage):
    ngramRange = _param("ngramRange", "the fewest and the most words in a term")
    multilingual = _param("multilingual", "fold accents and take words of any script")

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(ngramRange=[1, 1], multilingual=False, outputCol="features")
        self._setDefault(stopWords=list(ENGLISH_STOP_WORDS))

    def _analyzer(self) -> Analyzer:
        return Analyzer(
            tuple(self.getOrDefault("stopWords")),
            tuple(self.getOrDefault("ngramRange")),
            self.getOrDefault("multilingual"),
        )


class TextCleaningTransformer(_Stage, Transformer):
    """Adds a cleaned text column. Keeps all rows, using ``""`` when cleaning removes all text."""

    lowercase = _param("lowercase", "whether to lower the text")

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        self._setDefault(lowercase=True, outputCol="cleaned_text")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaner = Cleaner(
            self.getOrDefault("lowercase"), tuple(self.getOrDefault("stopWords"))
        )
        return dataset.withColumn(
            self.getOutputCol(), cleaner.clean(col(self.getInputCol()))
        )


class TfidfTransformer(_AnalyzingStage, Model):
    """Adds a TF-IDF vector column computed from the input text."""

    vocabulary = _param("vocabulary", "the lists 'term' and 'idf', in index order")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = TfidfModel(pa.table(self.getOrDefault("vocabulary")), self._analyzer())
        return dataset.withColumn(
            self.getOutputCol(), model.vector(col(self.getInputCol()))
        )


class TfidfEstimator(_AnalyzingStage, Estimator):
    """Learns a vocabulary and its IDF weights. See ``VocabularyRules`` for the limits."""

    maxFeatures = _param("maxFeatures", "the most terms to keep")
    minDf = _param(
        "minDf", "the lowest number (int) or share (float) of documents with a term"
    )
    maxDf = _param(
        "maxDf", "the highest number (int) or share (float) of documents with a term"
    )

    def __init__(self, **params: Any) -> None:
        super().__init__(**params)
        rules = VocabularyRules()
        self._setDefault(
            maxFeatures=rules.max_features, minDf=rules.min_df, maxDf=rules.max_df
        )

    def _fit(self, dataset: DataFrame) -> TfidfTransformer:
        rules = VocabularyRules(
            *map(self.getOrDefault, ("maxFeatures", "minDf", "maxDf"))
        )
        model = TfidfVectorizer(self._analyzer(), rules).fit(
            dataset, self.getInputCol()
        )
        vocabulary = model.vocabulary.select(["term", "idf"]).to_pydict()
        return self._copyValues(TfidfTransformer(vocabulary=vocabulary))
