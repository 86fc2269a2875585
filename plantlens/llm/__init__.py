"""Preparation of text corpora for language-model training: mixing, sharding, filtering and de-duplication.

Every operator takes a documents DataFrame (``doc_id``, ``text``, ``lang``,
``source``; other columns are left alone) and runs as Spark jobs over the whole
table.  A null text counts as an empty one.
"""
