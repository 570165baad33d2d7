"""Preparing text for language-model training: cleaning, deduplication, mixing and tokens.

Every operator takes DataFrames and column names and returns a DataFrame, so
it runs on any table.  :mod:`casebook.llm.queries` applies each one to the
``documents`` and ``conversations`` tables of a folder.
"""
