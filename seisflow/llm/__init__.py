"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with a general DataFrame interface and the
job that applies it to a folder of input tables.  Nothing else in the
library imports this subpackage.
"""
