"""Preparing text corpora for training language models: filters, deduplication, counts and mixing.

Every operator takes DataFrames and column names, reads whole texts and covers every row.
``queries`` holds the jobs over a folder of tables; ``corpus_pipeline`` at the repository
top chains five of the operators.
"""
