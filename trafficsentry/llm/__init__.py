"""Preparing documents and conversations as language-model training data."""
