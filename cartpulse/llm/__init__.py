"""Operators that turn a crawl of text documents into training data for language models."""
