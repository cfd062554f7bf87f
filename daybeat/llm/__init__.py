"""Training data preparation for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that return their input
rows pass all other columns through regardless of name, except that an output column overwrites an
input column of the same name. Operators may evaluate their input more than once, so it must be
deterministic.
"""
