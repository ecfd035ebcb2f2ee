"""Tests that filter models make identical predictions after a save/load round trip."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from reviewtone.llm import model_files
from reviewtone.llm.lexicon import Lexicon
from reviewtone.llm.segments import ExtremeValues
from reviewtone.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.llm.test_language import TRAINER, labelled, generate_sentences

# Synthetic insults for testing.
LOG_ODDS = {"grobnik": 5.25, "snarf*": 3.1}


def toxicity_model(log_odds):
    terms = pa.array(list(log_odds), pa.string())
    values = np.array(list(log_odds.values()))
    return ToxicityModel(
        Lexicon(terms, values, -0.02, 5), ExtremeValues(0.9, 0.01), -4.0, 2.5, 0.1
    )


def predict_with_both_models(spark, texts, saved_col, loaded_col):
    predictions_df = documents(spark, [*texts, *EDGE_CASE_TEXTS]).select(
        saved_col.alias("a"), loaded_col.alias("b")
    )
    return zip(*predictions_df.collect())


@pytest.mark.parametrize("n_each", [0, 100])
def test_language_model_round_trip(spark, tmp_path, n_each):
    saved = TRAINER.fit(labelled(spark, generate_sentences(0, n_each)))
    path = str(tmp_path / "model")
    model_files.save_language_model(spark, saved, path)
    loaded = model_files.load_language_model(spark, path)

    before, after = predict_with_both_models(
        spark, dict(generate_sentences(1, 5)), saved.identify(), loaded.identify()
    )
    assert before == after
    assert {prediction.lang_pred for prediction in after} == {"und", *saved.languages}


@pytest.mark.parametrize("log_odds", [{}, LOG_ODDS], ids=len)
def test_toxicity_model_round_trip(spark, tmp_path, log_odds):
    saved = toxicity_model(log_odds)
    path = str(tmp_path / "model")
    model_files.save_toxicity_model(spark, saved, path)
    loaded = model_files.load_toxicity_model(spark, path)

    before, after = predict_with_both_models(
        spark, ["snarfing old grobnik"], saved.assess(), loaded.assess()
    )
    assert before == after
    assert sum(len(prediction.passages) for prediction in after) == bool(log_odds)


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    path = str(tmp_path / "model")
    model_files.save_toxicity_model(spark, toxicity_model(LOG_ODDS), path)
    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_toxicity_model(spark, toxicity_model({}), path)
    with pytest.raises(ValueError, match="no such model"):
        model_files.load_language_model(spark, path)
    assert model_files.load_toxicity_model(
        spark, path
    ).lexicon.terms.to_pylist() == list(LOG_ODDS)
