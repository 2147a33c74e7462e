"""Operators for preparing text corpora and embeddings for model training.

Every operator takes a DataFrame and returns one.  Operators that return the
input rows put them in one struct column named ``doc`` beside their results,
so input columns can have any names; ``select("doc.*")`` gives the rows back.
``jobs`` applies the operators to whole tables.
"""
