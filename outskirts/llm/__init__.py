"""Text corpus preprocessing for language model training.

*Documents* are DataFrames with an integer ``doc_id`` and a string ``text``. Operators that add columns overwrite
existing columns of the same name and preserve all others. Nothing else in the library depends on this package.
"""
