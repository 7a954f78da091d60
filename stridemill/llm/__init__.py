"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with at least ``doc_id bigint`` and ``text string``. Unless documented
otherwise, operators handle edge cases as follows:

* Null text is treated as empty, and long text is never truncated.
* Each input row produces one output row, including duplicate rows and rows with a null id.
* Empty input produces an empty result with the usual schema.
* An input column with the same name as an output column is overwritten; other columns do not affect the result.
"""
