"""Sentiment classifiers on TF-IDF weights. Documents stay on the executors; the vocabulary bounds the model size."""
