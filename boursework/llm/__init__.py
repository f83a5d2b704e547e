"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Document DataFrames must have ``doc_id`` and
``text`` columns. Operators that add columns overwrite any existing columns with the same names.
"""
