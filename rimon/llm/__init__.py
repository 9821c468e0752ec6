"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes a ``documents`` DataFrame with at
least ``doc_id`` and ``text`` and returns a DataFrame; :mod:`rimon.llm.queries`
applies them to the tables of a folder.  Other columns of the input are never
read, so their names and types don't matter.
"""
