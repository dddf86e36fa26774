"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames; ``queries`` runs
them over a folder of tables.  Nothing outside this package imports it.
"""
