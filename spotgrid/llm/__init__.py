"""Prepare a text corpus for training a language model: filter, deduplicate, format and tokenize it."""
