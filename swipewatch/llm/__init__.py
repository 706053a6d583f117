"""Text corpus preparation for language model training: filtering, deduplication, mixing and layout.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column,
and follows these conventions:

- A word is a maximal run of characters other than space and U+0009 to U+000D. Null text is treated as empty.
- A document is identified by its id and its text, so rows with the same id but different text are distinct documents.
  Where order matters, documents are sorted by ascending id with nulls last, and ties are broken by a hash of the
  text.
- Other columns may have any name. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length. Tasks process them in blocks of about 1 MB.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss. Large ones are deleted
  after use; those that a result still reads from are retained.
"""
