"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or conversations):
filtering, deduplication, mixing, packing, sharding and storing token ids.
Operators take DataFrames and column names; ``jobs`` applies them to the
tables of a folder.
"""
