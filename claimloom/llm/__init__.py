"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise,
operators treat null text as an empty string, return an empty result for empty input, ignore additional
columns, and overwrite any input column that has the same name as an output column.
"""
