"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface and the thin query
that applies it to the tables of a folder. `corpus_pipeline.py` at the top of
the repository chains five of them over a document table.
"""
