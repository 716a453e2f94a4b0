"""Preparation of text for language-model training: formatting, filtering,
de-duplication, scoring and packing of documents.

Each module holds one operator as functions of DataFrames; ``queries`` applies
them to a folder of tables.  Operators take the columns they name and leave any
other column of their input alone.
"""
