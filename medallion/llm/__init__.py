"""Operators that prepare text corpora and vectors for training language models.

Every operator is a function from DataFrame to DataFrame.  ``queries`` holds
thin jobs that read the input tables and apply one operator each.
"""
