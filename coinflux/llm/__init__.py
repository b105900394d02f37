"""Corpus preparation for language models: cleaning, deduplication, mixing, sharding, encoding and search.

Every operator takes and returns DataFrames and names its columns by argument.
``jobs`` applies them to whole tables of a folder with production settings.
"""
