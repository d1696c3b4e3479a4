"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a folder. Nothing else in the package depends on this one.
"""
