"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` (an integer) and ``text`` columns and processes the
full text. Unless an operator documents otherwise, edge cases are handled as follows:

- Null text is treated as an empty string.
- A row with a null ``doc_id`` is processed normally and its ``doc_id`` stays null.
- Rows with the same ``doc_id`` are distinguished by their text.
- Duplicate rows produce one result per occurrence.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, so their names cannot collide with intermediate or output columns.
"""
