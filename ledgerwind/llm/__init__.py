"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. An operator returns either a report
with its own schema, or the documents with exactly their input columns. Additional input columns
may therefore have any name.
"""
