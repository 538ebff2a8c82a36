"""Preparation of language-model training text: filtering, near-duplicates, mixing, packing, sharding."""
