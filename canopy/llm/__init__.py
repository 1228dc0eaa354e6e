"""Preparing text corpora for training language models: cleaning, filtering, deduplication, mixing and output.

Each module is one operator on DataFrames and can be used on its own;
``jobs`` applies them to a folder of tables.  Nothing else in the library
imports this subpackage.
"""
