"""Preparing text corpora for language-model training: filters, deduplication, extraction and encoding.

Operators take DataFrames and parameters and return DataFrames. They read only
the columns they name, so other columns, whatever their names, do no harm.
``queries`` applies them to a folder of tables.
"""
