"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``jobs`` runs them over the
tables of a folder.  Words are runs of characters other than space and the
control characters tab to carriage return, in every module.
"""
