"""Operators for preparing language-model training data.

Each module holds one operator over DataFrames of documents; ``jobs`` applies
them to the tables of a source folder.
"""
