"""Preparation of training data: language, quality, duplicates, tokens, packing, shards and search."""
