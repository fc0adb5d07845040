"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless documented
otherwise, they all follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of their names. Functions that filter or sample
  documents pass them through unchanged; all others drop them.

Nothing else in the library depends on this subpackage.
"""
