"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and read only the columns they
specify, so other columns may have any name. Unless documented otherwise, null text is treated as an
empty string, each input row produces one output row, and empty input produces an empty result.
"""
