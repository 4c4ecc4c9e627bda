"""Operators that turn crawled and collected text into training data for language models."""
