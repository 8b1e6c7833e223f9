"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise:

- Null text is treated as empty, and text is never truncated.
- Null IDs are allowed and sort last.
- Rows with the same ID and text are treated as one document. They get the same result, and
  deduplication keeps one of them.
- Other columns are ignored or passed through. An input column with the same name as an output
  column is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
"""
