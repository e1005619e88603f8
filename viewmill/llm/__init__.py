"""Operators that turn crawled pages and raw documents into a corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Either may be null or duplicated; each operator documents how it
handles these cases. Other columns are ignored or passed through, regardless of their names.
"""
