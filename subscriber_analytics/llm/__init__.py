"""Preparing text, web pages and archives as training data for language models."""
