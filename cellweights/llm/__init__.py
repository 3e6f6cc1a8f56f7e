"""Operators that prepare text corpora, conversations and vectors for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with parameters;
``queries`` applies them to the tables of a data folder.
"""
