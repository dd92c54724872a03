"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface; ``corpus_jobs`` applies
them to a folder of tables. All of them take plain DataFrames with an id and a text
column, ignore columns they do not name, and treat a null text as an empty one.
"""
