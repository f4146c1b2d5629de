"""Operators that prepare text and vectors for training language models.

Every operator takes and returns DataFrames; the ``run_*`` functions beside
them read the ``documents`` or ``embeddings`` table of a folder and return one
row per document or vector. Nothing else in the package imports this one.
"""
