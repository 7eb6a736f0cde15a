"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text``. Edge cases are handled consistently:

* Rows with a null ``doc_id`` can't be referenced and are dropped.
* Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
* Null text is treated as an empty string. Input text is never truncated.
* Ties between documents are broken by ascending ``doc_id``.
* Columns that an operator isn't configured to read are ignored, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""
