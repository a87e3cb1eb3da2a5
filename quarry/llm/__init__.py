"""Building blocks for preparing text corpora to train language models on.

Archives, packing, personal data, secrets, vector search, quality rules, piece
encoding, quality scoring and near-duplicate removal, each as functions from
DataFrames to DataFrames.  ``queries`` applies them to whole tables.
"""
