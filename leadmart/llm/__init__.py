"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with `doc_id` and `text`; some operators also read `lang` and `source`.
Nothing else in leadmart imports this package.
"""
