"""Operators that turn web pages and documents into training data for language models.

Each operator takes a DataFrame and the names of its id and text columns. Ids are integers. The
following rules apply to all operators, in addition to those in their own docstrings:

- Empty input returns an empty DataFrame with the normal output schema.
- Texts are processed in full. A task's memory usage scales only with its longest text.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text, so ids may be
  null or duplicated. Rows with the same id and text are treated as the same document.
- Other columns may have any name and contents. Operators that return them pass them through
  unchanged, except that an added column overwrites an input column of the same name.
"""
