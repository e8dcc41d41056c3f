"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Row-level operators return the full input row as a struct
alongside their output columns, which avoids column name collisions.
"""
