"""Operators that prepare a text corpus for training language models.

Nothing else in starsift imports this package. Its operators take documents (rows with a
``doc_id`` and a ``text``) and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- Reports have one row per input row, even with duplicate rows or null or duplicate ids.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Any that share a name with an output column are replaced.
"""
