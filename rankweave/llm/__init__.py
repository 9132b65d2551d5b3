"""Operators that prepare text corpora for training language models.

Each module is one operator on a table of documents, with a job ``(spark, tables_dir)`` at
its end. ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
