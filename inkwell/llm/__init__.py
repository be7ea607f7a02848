"""Operators that prepare text documents for language-model training.

Every operator takes DataFrames and returns DataFrames. A document is a row
with ``doc_id`` and ``text``; further columns are carried or ignored as each
operator says. ``queries`` applies the operators to a folder of tables.
"""
