"""Operators that prepare a text corpus for training language models.

Most take a DataFrame and return it with additional columns. An input column with the same name as
an added column is replaced; all other columns pass through unchanged, regardless of name.
"""
