"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator with its own general interface; ``queries`` holds the runs
over a table folder. Tables follow one layout: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html).
"""
