"""Operators that turn web pages and documents into training data for language models.

Documents have a ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and ``html``. The
rest of the library does not depend on this package.
"""
