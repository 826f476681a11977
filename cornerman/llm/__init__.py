"""Operators for preparing text corpora for language-model training.

Every operator takes DataFrames (or a text column) and keeps its own general
interface; the thin functions named after what they return, which take
``(spark, tables_dir)``, apply it to the stored corpus tables.
"""
