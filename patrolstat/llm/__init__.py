"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames and one job taking a session and
the folder of tables. Nothing outside this subpackage imports it.
"""
