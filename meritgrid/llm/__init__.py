"""Preparation of text corpora for language-model training, on Spark DataFrames.

One module per operator; ``jobs`` applies each of them to the tables of a
folder. Nothing else in the library depends on this subpackage.
"""
