"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames with its own interface;
``jobs`` applies them to the tables of a folder.  Nothing outside this
subpackage imports it.
"""
