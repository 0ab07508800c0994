"""Operators that prepare a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, null text is treated
as empty, IDs may be null or duplicated, each input row is a separate document, and empty input produces an empty
result. Operators that report on documents read only the columns they specify. Operators that filter or rewrite
documents pass through all other columns, regardless of name.
"""
