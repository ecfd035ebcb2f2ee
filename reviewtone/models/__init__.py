"""Trainable models: the vectorizer, the classifier and the sentiment model that combines them."""
