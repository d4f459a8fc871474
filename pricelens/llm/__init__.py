"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or web pages) and
the job that applies it to a whole table folder.
"""
