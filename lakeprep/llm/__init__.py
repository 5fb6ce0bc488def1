"""Operators that prepare text for training language models: tokens, duplicates, filters, shards."""
