"""Sentiment analysis of product reviews on Apache Spark.

The top-level API covers fitting, saving, loading and applying a model. End-to-end jobs are in
``plans`` and ``streaming``; their building blocks are in ``functions``, ``operators`` and
``sources``.
"""

from reviewtone.functions.terms import Analyzer
from reviewtone.functions.text import Cleaner
from reviewtone.models.classifier import (
    LinearClassifier,
    LogisticTrainer,
    SingleClassError,
)
from reviewtone.models.sentiment import SentimentModel, SentimentTrainer
from reviewtone.models.tfidf import EmptyVocabularyError, TfidfModel, TfidfVectorizer
from reviewtone.operators.vocabulary import VocabularyRules
from reviewtone.session import build_session
from reviewtone.sources.model_files import load_model, save_model

__all__ = [
    "Analyzer",
    "Cleaner",
    "EmptyVocabularyError",
    "LinearClassifier",
    "LogisticTrainer",
    "SentimentModel",
    "SentimentTrainer",
    "SingleClassError",
    "TfidfModel",
    "TfidfVectorizer",
    "VocabularyRules",
    "build_session",
    "load_model",
    "save_model",
]
