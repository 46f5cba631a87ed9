"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, so duplicate rows are duplicate documents and each gets a result row;
- a null or duplicate `doc_id` is passed through unchanged;
- other columns are ignored by reports and preserved by filters, regardless of their names;
- an empty corpus produces an empty result.
"""
