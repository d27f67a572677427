"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of texts; ``queries`` applies them to the tables
of a folder.  Helpers shared by several operators are ``words`` (word hashes of whole batches)
and ``similar_sets`` (exact comparison of sets that share a bucket).
"""
