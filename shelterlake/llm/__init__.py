"""Preparing text, pages and embeddings for training large language models."""
