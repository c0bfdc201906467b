"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and some also use
``lang`` and ``source``. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Text is never truncated, regardless of length.
- Rows with the same ``doc_id`` and ``text`` count as one document. Rows that share only the id are
  distinct documents, ordered by text hash. Null ids sort first.
- Other columns are never read, so they cannot cause name collisions.
- Empty input produces an empty result with the usual schema.
"""
