"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and packing.

The operators take DataFrames. A corpus must have ``doc_id`` (bigint) and ``text`` columns and may have others.
Nothing else in the library depends on this package.
"""
