"""Prepare text corpora for language-model training: filter, deduplicate, mix, format and pack.

Operators take and return DataFrames; ``jobs`` applies them to a folder of Parquet tables. Documents
have ``doc_id`` and ``text`` columns, and some operators also read ``source``. The rest of the
library does not depend on this package.
"""
