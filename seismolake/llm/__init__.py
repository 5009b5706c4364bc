"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Each module implements one operator and
documents how it handles nulls, empty text and duplicate rows. ``queries`` binds the operators to
the input tables.
"""
