"""Preparation of training data for language models: archives, shards, filters, duplicates, packing."""
