"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names, reads only the columns it
names, and returns a DataFrame keyed by the document id.  A null text counts as
an empty one.
"""
