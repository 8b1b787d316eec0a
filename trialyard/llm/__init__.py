"""Operators that turn a text corpus into training data for language models. See this package's ``README.md``.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise, null text is
treated as empty, text is never truncated, each input row produces one output row even if its id is null or
duplicated, other columns are ignored regardless of their names, and empty input produces an empty result.
"""
