"""Spark ML side: config translation, vectorizers, classifiers and the model registry."""
