"""LLM training data preparation: scoring, filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- ``doc_id`` may be null or duplicated, and each row is treated as a separate document;
- other columns are ignored or passed through unchanged, regardless of their names;
- empty input produces an empty result.
"""
