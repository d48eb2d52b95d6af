"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and search.

Operators take documents with an integer `doc_id` column and a `text` column. Unless documented otherwise, null text is
treated as empty, ids may be null or duplicated, and other columns are ignored or passed through regardless of name.
"""
