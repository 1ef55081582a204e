"""Text preparation for language-model training: filtering, deduplication, scoring, mixing, packing and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty. Nulls in other columns are treated as ordinary values.
- Text is never truncated.
- Every row is a document. Duplicate rows and ids are separate documents, each with its own result.
- Empty input returns an empty result with the usual schema.
- Reports ignore extra columns, and filters pass them through unchanged, regardless of their names.

Nothing else in the library depends on this package.
"""
