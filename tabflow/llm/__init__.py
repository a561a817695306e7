"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator over a table of documents (or crawled pages): quality rules,
exact and near duplicates, repeated passages, source mixing, tokenisation, language
identification, URL trust, sharding and web archives.  ``queries`` applies each operator to a
folder of tables.

Operators that return to a row after a shuffle name it by its file and its place there
(``rows.numbered``), which does not depend on how Spark cuts the files.  Input that is no plain
Parquet table is stored once first.
"""
