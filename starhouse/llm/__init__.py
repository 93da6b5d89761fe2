"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function of a documents DataFrame (``doc_id``,
``text`` and, where it says so, ``lang`` and ``source``) plus a ``*_job`` function
of ``(spark, tables_dir)`` that applies it to the whole documents table.
"""
