"""Operators that prepare text collections for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to the ``documents``, ``pages``, ``benchmark``, ``labels``
and ``embeddings`` tables of a data folder.  Nothing else in the library
imports this subpackage.
"""
