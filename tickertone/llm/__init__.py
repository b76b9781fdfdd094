"""Prepare text and embeddings for language model training: filter, deduplicate, redact, tokenize, pack and shard.

The rest of the library does not depend on this subpackage. Each module defines reusable DataFrame transformations,
followed by a job that applies them to a directory of tables.
"""
