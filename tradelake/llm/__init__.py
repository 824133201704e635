"""Preparing text for language-model training: archives, filters, duplicates, tokens.

Nothing outside this package imports it. Each module holds one operator on
DataFrames; ``jobs`` applies them to whole tables.
"""
