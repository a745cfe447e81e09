"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames with its own parameters; the
jobs in :mod:`fleetlens.llm.queries` apply them to whole tables.
"""
