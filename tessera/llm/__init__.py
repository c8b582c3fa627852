"""Operators that prepare text corpora for training language models.

Each operator takes a DataFrame of documents with an id and a text column.
Rules that hold for all of them: a null text counts as empty, extra columns are
carried along unless a result column has the same name (then the result wins),
every row is read whole, and repeated rows are judged like any others.
"""
