"""Text corpus preprocessing for LLM training. See this package's ``README.md`` for an overview.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and ignore its other columns.
Nothing else in the library depends on this package.
"""
