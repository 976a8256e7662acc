"""Operators that clean, deduplicate, score and shard text for language-model training."""
