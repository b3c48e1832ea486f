"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they handle edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Each input row produces its own result, including duplicate rows and rows with a null ID.
- Empty input produces an empty result with the usual schema.
- Other columns never affect the result. Operators that add columns overwrite existing columns
  with the same name and leave the rest unchanged.
"""
