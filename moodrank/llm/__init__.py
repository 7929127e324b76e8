"""Operators for building language-model training corpora.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the stored tables.  The text operators read columns ``doc_id`` and
``text`` and leave any further columns of their input alone.
"""
