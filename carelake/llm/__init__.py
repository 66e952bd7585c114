"""Text corpus preparation for language model training: filtering, deduplication, scanning, tokenization and packing.

The text operators take a DataFrame with ``doc_id`` and ``text``. Other columns may have any name; they are either
omitted from reports or passed through unchanged. Null text is always treated as an empty string.
"""
