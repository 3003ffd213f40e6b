"""Operators that prepare text corpora for training language models.

Documents are rows with an integer `doc_id` and a `text`. An operator that adds columns replaces
input columns of the same names and passes all others through. The rest of the library does not
depend on this package.
"""
