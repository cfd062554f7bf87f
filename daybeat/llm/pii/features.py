"""Format and context features used to classify candidate PII spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeat.llm.pii.candidates import PII_TYPES

# Context keywords that indicate each PII type, followed by keywords that indicate a non-PII value.
PII_CONTEXT_PATTERNS = {
    "email": "mail|contact|write to",
    "ip": r"\bip|address|client|host",
    "card": "card|visa|amex|carte|karte|tarjeta",
    "phone": r"phone|\btel|\bcall|mobile|\bfax|\bcell",
    "iban": "iban|account|konto|compte|cuenta",
    "ssn": r"\bssn|social security|taxpayer",
    "secret": r"passw|\bpwd|secret|token|key\b|bearer|credential",
}
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|isbn|serial|tracking|\bsku|\bpart\b|ticket|version|build|commit|\bsha|md5|"
    r"hash|checksum|uuid|date|time|total|price|\bid\b"
)
CHAR_COUNT_PATTERNS = (
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    " ",
    r"\.",
    "-",
    ":",
    "[/_]",
    r"[^\w .:/-]",
    "[0-9][A-Za-z]",
)
SHAPE_PATTERNS = (
    r"^\+",
    "^0",
    r"\(\d+\)",
    r"\d{3}\W+\d{3}\W\d{4}$",
    r"^(?:19|20)\d\d\D|\D(?:19|20)\d\d$",
    r"^[\p{XDigit}-]+$",
    r"\W\pL{2,}$",
)
LEFT_CONTEXT_PATTERNS = (
    NON_PII_CONTEXT_PATTERN,
    r"[\pL\pN]$",
    r"\d[ .,:/)-]{1,2}$",
    """= ?["']?$""",
    "[/#$€£]$",
)
RIGHT_CONTEXT_PATTERNS = (r"^[\pL\pN]", r"^[.,:/-]\d", r"^ \d", r"^\.\pL|^\(")


def extract_span_features(candidate: Column) -> Column:
    """Return a candidate's feature vector as an array of small integers."""
    value = candidate["value"]
    kind = candidate["kind"]
    left_context = F.lower(candidate["before"])
    # A keyword counts only if at most one word separates it from the candidate.
    keyword_matches = [
        F.when(kind == pii_type, left_context.rlike(rf"(?:{pattern})\w*+\W*+\w*+\W*+$"))
        for pii_type, pattern in PII_CONTEXT_PATTERNS.items()
    ]
    features = [
        candidate["generator"],
        *(kind == pii_type for pii_type in PII_TYPES),
        candidate["well_formed"],
        F.length(value),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in CHAR_COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in SHAPE_PATTERNS),
        F.coalesce(*keyword_matches),
        *(left_context.rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(candidate["after"].rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
    ]
    return F.array(*(feature.cast("int") for feature in features))
