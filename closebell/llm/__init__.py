"""Text corpus and embedding preparation for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``; embeddings are rows with an integer
``vec_id`` and an ``embedding`` array. Nothing else in the library depends on this subpackage.

Operators that return their input rows pass through any extra columns, regardless of name. An input
column is overwritten only if it has the same name as one of the operator's output columns.
"""
