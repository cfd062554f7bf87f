"""Find and redact personal data, with SQL functions alone.

Patterns propose overlapping candidates (``candidates``), boosted trees judge each by its format and
context (``features``, ``model``), and those over their kind's calibrated threshold are redacted
(``redaction``). Without labelled spans, ``examples`` makes training data from the corpus.
"""
