"""Regexes that extract candidate PII spans, and format checks that confirm some of them.

All patterns run in linear time and constant stack space on any input: quantifiers are bounded or
possessive, and lookbehinds prevent a match from being retried inside a run of characters.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybeat.llm.expressions import let, prefix_scan

PII_TYPES = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
BASE_PII_TYPES = PII_TYPES[:4]
CONTEXT_CHARS = 32
CANDIDATES_SCHEMA = """array<struct<
    generator: int, kind: string, start: int, end: int, value: string, before: string,
    after: string, well_formed: boolean, base: boolean>>"""
# Access key prefixes used by well-known services.
API_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
DIGIT_PATTERN = "[0-9]"
OBFUSCATED_AT_PATTERN = r"[\[({](?i:at)[\])}]"
OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that extracts the leftmost non-overlapping matches of ``pattern``.

    It runs only on texts that match the ``hint`` prefilter. Well-formed matches from a ``base``
    generator are treated as PII regardless of the model score.
    """

    kind: str
    hint: str
    pattern: str
    base: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "ip", DIGIT_PATTERN, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", base=True
    ),
    CandidateGenerator("card", DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9]){12,}+", base=True),
    CandidateGenerator("phone", DIGIT_PATTERN, r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++ ?@ ?[\pL\pN-]++(?:\.[\pL\pN-]++)++",
    ),
    CandidateGenerator(
        "email",
        OBFUSCATED_AT_PATTERN,
        rf"(?<![\w.+-])[\w.+-]++ ?{OBFUSCATED_AT_PATTERN} ?[\w-]++(?:{OBFUSCATED_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        DIGIT_PATTERN,
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}(?:[ -]\d{4,6}){2,3})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        DIGIT_PATTERN,
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    ),
    CandidateGenerator(
        "iban",
        DIGIT_PATTERN,
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "ssn", DIGIT_PATTERN, r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "secret",
        r"[\w+/-]{20}",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]++={0,2}",
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+"""),
)
PREFILTER_PATTERNS = tuple(
    dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS)
)


def extract_candidates(text: Column) -> Column:
    """Return all candidate spans in a text, with code point offsets and surrounding context."""

    def run_generators(prefilter_hits: Column) -> Column:
        empty_array = F.array().cast(CANDIDATES_SCHEMA)
        candidate_arrays = [
            F.when(
                prefilter_hits[PREFILTER_PATTERNS.index(generator.hint)],
                _matches(text, i),
            ).otherwise(empty_array)
            for i, generator in enumerate(CANDIDATE_GENERATORS)
        ]
        return F.concat(*candidate_arrays)

    return let(
        F.array(*(text.rlike(pattern) for pattern in PREFILTER_PATTERNS)),
        run_generators,
    )


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _matches(text: Column, generator_index: int) -> Column:
    """Return the candidate spans for one generator.

    Spark does not return match offsets, so they are computed as a running sum of match and gap
    lengths.
    """
    generator = CANDIDATE_GENERATORS[generator_index]

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            well_formed = _is_well_formed(generator.kind, values[i])
            return F.struct(
                F.lit(generator_index),
                F.lit(generator.kind),
                end - F.length(values[i]),
                end,
                values[i],
                F.right(gaps[i], F.lit(CONTEXT_CHARS)),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)),
                well_formed,
                well_formed if generator.base else F.lit(False),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, operator.add), build_candidate
        ).cast(CANDIDATES_SCHEMA)

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, generator.pattern))
        return let(gaps, lambda bound_gaps: build_candidates(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _is_well_formed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(
            rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$|::|^(?:\w+:){{7}}"
        )
    if kind == "card":
        return let(
            extract_digits(value),
            lambda digits: F.length(digits).between(13, 19)
            & _passes_luhn_check(digits),
        )
    if kind == "phone":
        return F.length(extract_digits(value)).between(9, 15)
    if kind == "iban":
        return _iban_mod_97(F.regexp_replace(value, "^(....)(.*)", "$2$1")) == 1
    if kind == "ssn":
        return extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)")
    if kind == "secret":
        return value.rlike(f"^(?:{'|'.join(API_KEY_PREFIXES)})")
    return F.lit(True)


def _passes_luhn_check(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted = F.transform(F.split(F.reverse(digits), ""), apply_weight)
    return F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit) % 10 == 0


def _iban_mod_97(code: Column) -> Column:
    """Return the numeric value of ``code`` modulo 97, with letters A-Z expanded to 10-35."""
    chars = F.regexp_extract_all(code, F.lit("[A-Z0-9]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
    )
