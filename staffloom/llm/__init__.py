"""Text corpus preprocessing for language model training: filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return
one row per input row, including duplicate rows and null ids, and treat null text as empty.
Other input columns are never read, but are overwritten if they share a name with an output column.
"""
