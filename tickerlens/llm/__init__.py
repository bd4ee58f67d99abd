"""Preparing text for training language models: archives, filters, duplicates, mixing, tokens."""
