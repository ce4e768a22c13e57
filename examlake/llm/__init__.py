"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents, with an integer ``doc_id`` and a string ``text``, and share the
conventions below. Operator-specific behaviour is described in each operator's docstring.

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Operators that measure or encode ignore them, and those that
  filter or redact pass them through unchanged.

Nothing else in the library depends on this package.
"""
