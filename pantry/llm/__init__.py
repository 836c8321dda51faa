"""Operators for preparing text corpora for language models.

Each module holds one operator over DataFrames of documents; ``pantry.llm.jobs`` applies
them to the tables of a folder.  Nothing else in the library depends on this package.
"""
