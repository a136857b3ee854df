"""Operators that prepare text corpora for language-model training.

Each module holds one operator.  Operators take a DataFrame, read only the columns they
name (extra columns, whatever their names, are ignored) and treat a null text as empty.
"""
