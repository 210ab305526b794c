"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes DataFrames, plus the job that runs
it over a folder of tables. Nothing outside this package imports it.
"""
