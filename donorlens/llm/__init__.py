"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from Spark ``DataFrame``s to a
``DataFrame``.  ``jobs`` applies them to the tables of a data folder with
production settings.  Nothing outside this package imports it.
"""
