"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package.

Unless documented otherwise, a document table has an integer ``doc_id`` and a ``text`` column.
Other columns are ignored or passed through, and are overwritten by output columns of the same
name. Empty input produces an empty result with the usual schema.
"""
