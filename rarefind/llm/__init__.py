"""Operators that turn raw documents and conversations into training data for language models.

A documents table has the columns ``doc_id`` and ``text``; some operators also read ``lang`` or
``source``. Unless documented otherwise, all operators follow these rules:

- Null text is treated as empty, and texts are never truncated.
- Ids may be null or duplicated. Each row gets its own result, and equal rows get equal results.
- Empty input produces an empty result with the usual schema.
- Other columns are passed through, regardless of name. An input column with the same name as one
  the operator adds is overwritten.
"""
