"""Generate training examples for an unlabelled corpus by injecting synthetic values into its text.

Values are generated randomly from format templates rather than taken from real personal data. Hard
negatives are injected too; when they share a format with PII, only the preceding words distinguish
them.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeat.llm.expressions import create_literal_table
from daybeat.llm.pii.candidates import API_KEY_PREFIXES
from daybeat.llm.sampling import bounded_sample
from daybeat.workspace import materialize

EXAMPLES_SCHEMA = (
    "text: string, spans: array<struct<kind: string, start: int, end: int>>"
)
PLAIN_PROSE_PATTERN = r"(?<!\S)(?:[\pL.,]{1,15}+ ){12}"
# Character set for each placeholder in a format template; all other characters are literals.
PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "2345678",
    "^": string.ascii_uppercase + "234567",
    "~": string.ascii_lowercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


class SyntheticValueSpec(NamedTuple):
    """Value formats for a PII ``kind`` (None for non-PII), and context phrases with a ``{}`` slot."""

    kind: str | None
    shapes: Sequence[str]
    phrases: Sequence[str]
    finish: Callable[[str], str] = str


def with_luhn_digit(number: str) -> str:
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{number}{-total % 10}"


def with_wrong_digit(number: str) -> str:
    return f"{number}{(int(with_luhn_digit(number)[-1]) + 1) % 10}"


def with_iban_digits(iban: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in (iban[4:] + iban[:2]).replace(" ", "")
    )
    return f"{iban[:2]}{98 - int(number + '00') % 97:02}{iban[4:]}"


BARE_PHRASES = ("{}", "{}", "({})")
NUMERIC_CONTEXT_PHRASES = ("%#### {}", "{} %###")
CARD_FORMATS = (
    "4" + "#" * 14,
    "5### #### #### ###",
    "4###-####-####-###",
    "37## ###### ####",
)
CARD_PHRASES = ("card {}", "Card number: {}", "Visa {}", "tarjeta {}")
UNAMBIGUOUS_PHONE_FORMATS = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0% ## ## ## ##",
    "0%# #### ####",
)
INTERNATIONAL_PHONE_FORMATS = (
    "+1 (%##) %##-####",
    "+%# %# #### ####",
    "+%# %## ### ###",
    "+%##########",
)
PHONE_PHRASES = ("phone: {}", "Tel. {}", "call {}", "mobile number {}", "Fax {}")
AMBIGUOUS_NUMBER_FORMATS = (
    "%#########",
    "%########",
    "%## ### ###",
    "0%#########",
    "%##-####",
)
IBAN_FORMATS = (
    "DE00##################",
    "GB00 ABCD #### #### #### ##",
    "ES00 #### #### #### #### ####",
    "NL00ABCD##########",
)
ORDER_PHRASES = (
    "order {}",
    "Invoice no. {}",
    "tracking number {}",
    "serial: {}",
    "part {}",
    "#{}",
)
TOKEN_FORMATS = (
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "*" * 24,
    "*" * 40,
    "*" * 20 + "/" + "*" * 21 + "==",
)
API_KEY_FORMATS = [
    prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in API_KEY_PREFIXES
]
PASSWORD_FORMATS = (
    "*" * 8,
    "*" * 14,
    "&" * 12,
    "&" * 18,
    "~~~~~~##",
    "^~~~~~#!",
    "~~~~_****#",
)
SECRET_PHRASES = (
    "password={}",
    "Password: {}",
    'token = "{}"',
    "api_key={}",
    "secret: '{}'",
)
SETTING_PHRASES = (
    "name={}",
    "Note: {}",
    'title = "{}"',
    "id={}",
    "mode: '{}'",
    "checksum={}",
)
SYNTHETIC_VALUE_SPECS = (
    SyntheticValueSpec(
        "email",
        ("~~~~.~~~~#@~~~~~.example", "~~~~@example.org"),
        (*BARE_PHRASES, "mail: {}"),
    ),
    SyntheticValueSpec(
        "email",
        ("~~é~~@~~~ü~.example", "~~~~~ @ example.com"),
        (*BARE_PHRASES, "contact {}"),
    ),
    SyntheticValueSpec(
        "email",
        ("~~~~~ [at] example [dot] com", "~~.~~~~(at)example.org"),
        (*BARE_PHRASES, "mail {}"),
    ),
    SyntheticValueSpec(
        "ip", ("1##.##.1##.#", "%#.1##.##.1##"), (*BARE_PHRASES, "IP {}", "host: {}")
    ),
    SyntheticValueSpec(
        "ip",
        ("2001:db8::&&&&:&&&", "2001:db8" + ":&&&&" * 6),
        (*BARE_PHRASES, "address {}"),
    ),
    SyntheticValueSpec(
        "card",
        CARD_FORMATS,
        (*BARE_PHRASES, "{} 1#/2#", *CARD_PHRASES),
        with_luhn_digit,
    ),
    SyntheticValueSpec(
        "card", CARD_FORMATS[:1], NUMERIC_CONTEXT_PHRASES, with_luhn_digit
    ),
    SyntheticValueSpec("card", CARD_FORMATS, CARD_PHRASES, with_wrong_digit),
    SyntheticValueSpec(
        "phone", UNAMBIGUOUS_PHONE_FORMATS, (*BARE_PHRASES, *PHONE_PHRASES)
    ),
    SyntheticValueSpec(
        "phone",
        INTERNATIONAL_PHONE_FORMATS,
        (*BARE_PHRASES, "{} " + "#" * 11, "{} " + "#" * 16, *PHONE_PHRASES),
    ),
    SyntheticValueSpec("phone", AMBIGUOUS_NUMBER_FORMATS, PHONE_PHRASES),
    SyntheticValueSpec(
        "iban",
        IBAN_FORMATS,
        (*BARE_PHRASES, "IBAN: {}", "account {}"),
        with_iban_digits,
    ),
    SyntheticValueSpec(
        "ssn",
        ("1%#-%#-%###", "%%1-%#-%###"),
        (*BARE_PHRASES, "SSN {}", "social security number {}"),
    ),
    SyntheticValueSpec(
        "ssn", ("1%#%#%###", "%%1 %# %###"), ("SSN: {}", "social security {}")
    ),
    SyntheticValueSpec(
        "secret", API_KEY_FORMATS, (*BARE_PHRASES, *BARE_PHRASES, *SECRET_PHRASES)
    ),
    SyntheticValueSpec("secret", API_KEY_FORMATS[:2], BARE_PHRASES),
    SyntheticValueSpec("secret", TOKEN_FORMATS, (*SECRET_PHRASES, "Bearer {}")),
    SyntheticValueSpec("secret", PASSWORD_FORMATS, SECRET_PHRASES),
    SyntheticValueSpec(
        None,
        ("## @ #.##", "~~~~ @ ##.#", "1#:%#:%#", "0#:1#:0#"),
        (*BARE_PHRASES, "time {}"),
    ),
    SyntheticValueSpec(
        None,
        CARD_FORMATS,
        (*BARE_PHRASES, *NUMERIC_CONTEXT_PHRASES, *ORDER_PHRASES),
        with_wrong_digit,
    ),
    SyntheticValueSpec(
        None,
        ("1" + "#" * 12, "978-#-###-#####-#", "#" * 22, "#." + "#" * 14),
        BARE_PHRASES,
    ),
    SyntheticValueSpec(
        None, AMBIGUOUS_NUMBER_FORMATS, (*BARE_PHRASES, *ORDER_PHRASES, "total {}")
    ),
    SyntheticValueSpec(
        None,
        (*UNAMBIGUOUS_PHONE_FORMATS[1:3], "###-##-####", *IBAN_FORMATS),
        ORDER_PHRASES,
    ),
    SyntheticValueSpec(
        None,
        ("20##-0%-1#", "1#.0%.20##", "19##-20##", "%#####", "%# ###", "##.##.###"),
        BARE_PHRASES,
    ),
    SyntheticValueSpec(
        None,
        ("## ## ## ##", "%#.### ##", "20##0%1#", "AB##" + "^" * 12, "##.####"),
        BARE_PHRASES,
    ),
    SyntheticValueSpec(
        None,
        TOKEN_FORMATS,
        (*BARE_PHRASES, "commit {}", "sha256: {}", "md5={}", "/{}.png"),
    ),
    SyntheticValueSpec(None, PASSWORD_FORMATS, SETTING_PHRASES),
    SyntheticValueSpec(
        None,
        ("~" * 7, "^~~~~~~~~", "//~~~~.example/~~~"),
        (*SETTING_PHRASES, "https:{}"),
    ),
    SyntheticValueSpec(
        None, ("~" * 6, "~" * 9, "~~~~~~~."), ("the key: {}", "a secret: {}")
    ),
    SyntheticValueSpec(
        None,
        ("&&&&&&&&" + "-&&&&" * 3 + "-" + "&" * 12, "~~~~~-" * 4 + "~~#"),
        BARE_PHRASES,
    ),
    SyntheticValueSpec(
        None,
        ("~~~~~_" * 4 + "~~", "~~~~/" * 5 + "~#", "~~~~^" * 5 + "~~"),
        BARE_PHRASES,
    ),
    SyntheticValueSpec(
        None,
        ("~" * 20, "~" * 21, "~" * 26, "~~~~~~_" * 3 + "~~~"),
        BARE_PHRASES,
        str.upper,
    ),
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate ``count`` short texts labelled with the ``spans`` of the injected PII.

    The surrounding prose comes from a hash-based sample of at most ``count`` documents. If the
    sample contains no prose, the values are generated without it.
    """
    prose = docs.select(
        "doc_id", F.regexp_extract("text", PLAIN_PROSE_PATTERN, 0).alias("prose")
    )
    sampled_rows = bounded_sample(prose, count, "doc_id").collect()
    contexts = [row.prose.split() for row in sampled_rows if row.prose] or [[]]
    rng = random.Random(seed)

    def fill_placeholders(template: str) -> str:
        return "".join(
            rng.choice(PLACEHOLDER_CHARSETS.get(char, char)) for char in template
        )

    def generate_example(spec: SyntheticValueSpec) -> dict:
        words = rng.choice(contexts)
        insert_index = rng.randint(0, len(words))
        prefix, suffix = fill_placeholders(rng.choice(spec.phrases)).split("{}")
        left_context = " ".join([*words[:insert_index], prefix])
        value = spec.finish(fill_placeholders(rng.choice(spec.shapes)))
        span = {
            "kind": spec.kind,
            "start": len(left_context),
            "end": len(left_context) + len(value),
        }
        text = left_context + value + " ".join([suffix, *words[insert_index:]])
        return {"text": text, "spans": [span] if spec.kind else []}

    rows = [
        generate_example(SYNTHETIC_VALUE_SPECS[i % len(SYNTHETIC_VALUE_SPECS)])
        for i in range(count)
    ]
    # Materialize so that downstream query plans don't embed the examples as a huge literal.
    return materialize(create_literal_table(docs.sparkSession, rows, EXAMPLES_SCHEMA))
