"""Test the cleaning and TF-IDF stages with MLlib tuning and pipeline persistence."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from reviewtone import Analyzer, TfidfVectorizer
from reviewtone.models.stages import TextCleaningTransformer, TfidfEstimator
from reviewtone.queries import inputs


def vectors(features_df):
    return dict(features_df.select("review_id", "features").collect())


def test_reloaded_pipeline_matches_tfidf_vectorizer(spark, odd_dir, tmp_path):
    corpus = inputs.labelled_reviews(spark, odd_dir)
    expected_df, _ = TfidfVectorizer(Analyzer(("the",), (1, 2))).fit_transform(corpus)
    stages = [
        TextCleaningTransformer(inputCol="review_text"),
        TfidfEstimator(inputCol="cleaned_text", stopWords=["the"], ngramRange=[1, 2]),
    ]

    Pipeline(stages=stages).fit(corpus).save(str(tmp_path / "stages"))
    loaded_model = PipelineModel.load(str(tmp_path / "stages"))

    assert vectors(loaded_model.transform(corpus)) == vectors(expected_df)


def test_vocabulary_size_can_be_tuned_with_mllib_classifier(spark, odd_dir):
    tfidf = TfidfEstimator(inputCol="text")
    grid_search = TrainValidationSplit(
        estimator=Pipeline(stages=[tfidf, NaiveBayes()]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(tfidf.maxFeatures, [1, 20])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        seed=1,
    )
    best_model = grid_search.fit(inputs.labelled_reviews(spark, odd_dir)).bestModel
    assert len(best_model.stages[0].getOrDefault("vocabulary")["term"]) == 20
