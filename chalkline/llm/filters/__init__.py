"""Trained classifiers for document filtering."""
