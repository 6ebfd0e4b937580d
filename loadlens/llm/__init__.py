"""Corpus preparation for training data: scoring, cleaning, de-duplication,
decontamination and mixing of text collections.

Every operator takes DataFrames and names its columns by parameter. The
functions in ``jobs`` apply them to a folder of tables.
"""
