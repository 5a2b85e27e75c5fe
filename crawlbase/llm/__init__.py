"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and reads only the columns it names, so further
columns, whatever they are called, neither clash nor change a result.
"""
