"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages, and the
job that applies it to a folder of tables. Nothing else in the library
depends on this package.

Conventions shared by the operators: a null text is an empty text; a word is a
run of characters other than space and the control characters tab to carriage
return; input columns that the operator does not name are passed through
untouched, and an output column replaces an input column of the same name.
"""
