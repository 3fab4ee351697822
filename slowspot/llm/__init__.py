"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless its
docstring says otherwise:

- Null text is treated as empty, and rows with a null ``doc_id`` are dropped.
- Texts are never truncated, regardless of length.
- Other columns are never read, regardless of their names. Operators that filter or rewrite
  documents pass them through.
- Duplicate input rows produce duplicate output rows, and empty input produces empty output.
"""
