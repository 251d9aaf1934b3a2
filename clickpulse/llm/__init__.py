"""Preparing text corpora for training language models: duplicates, toxicity, mixing, tokens, shards."""
