"""Operators for preparing language-model training data with Spark.

Each module holds one operator on plain DataFrames; ``queries`` applies them
to the tables of a corpus folder.
"""
