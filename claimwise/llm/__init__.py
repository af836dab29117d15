"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents and a function of
(spark, table folder) that applies it to the whole ``documents`` table.
Nothing else in the library imports this subpackage.
"""
