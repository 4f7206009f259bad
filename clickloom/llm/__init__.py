"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Unless documented otherwise, operators read the `doc_id` (integer) and `text` columns and ignore all
others, regardless of name. Filters return the input columns unchanged. Null text is treated as an
empty string.
"""
