"""Operators that turn a crawl of raw documents into training data for language models.

Each module holds one operator with a general interface; :mod:`mailsieve.llm.jobs`
applies them to the ``documents`` and ``embeddings`` tables. Every operator reads the
columns it needs by name, so further columns of any name may be present.
"""
