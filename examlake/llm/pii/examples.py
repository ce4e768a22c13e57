"""Synthetic labelled training data for when no annotated texts exist. All values are fake.

Each text mixes PII with hard negatives (non-PII values in similar formats), with or without their
usual context keywords. This lets a model learn which formats are conclusive on their own and which
need context. Coverage is limited to these templates, so prefer real annotations when available.
"""

import random
import re
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from examlake.llm.expressions import create_literal_df

# Mask syntax: {d3} expands to three characters from alphabet d, and {d2-4} to two to four.
_ALPHABETS = {
    "d": string.digits,
    "n": "234578",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "B": string.ascii_uppercase + "234567",
    "x": "0123456789abcdef",
    "w": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits * 3 + "!#$%*",
}
_FILLER_WORDS = (
    "and then we saw that the le la und der con una with from of in is was est".split()
)


def _with_luhn_digit(value: str) -> str:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    total = sum(
        sum(divmod(digit * (2 - position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return f"{value}{-total % 10}"


def _with_wrong_luhn_digit(value: str) -> str:
    return f"{value}{(int(_with_luhn_digit(value)[-1]) + 1) % 10}"


def _with_iban_digits(value: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", ""))
    )
    return f"{value[:2]}{98 - number % 97:02}{value[4:]}"


class _ValueTemplate(NamedTuple):
    """Template for values of one PII kind, or for non-PII values if ``kind`` is None.

    ``masks`` (value formats) and ``leads`` (context prefixes) are ``|``-separated alternatives.
    """

    kind: str | None
    masks: str
    leads: str
    finish: Callable[[str], str] = str


_VALUE_TEMPLATES = (
    _ValueTemplate(
        "email",
        "{a3-18}.{d2}@{a4-8}{d1}.example.com|{a4-9}@example.org",
        "|mail: |write to ",
    ),
    _ValueTemplate(
        "email",
        "{a5} [at] {a6} [dot] org|{a4}.{a6}(at){a7}.com|{a6} at {a5} dot net",
        "|reach ",
    ),
    _ValueTemplate(
        "ip",
        "{n1}{d1}.1{d2}.{n1}{d1}.1{d2}|1{d2}.1{d2}.1{d2}.{n1}{d0-1}",
        "|server |ip=",
    ),
    _ValueTemplate(
        "ip",
        "2001:db8:{x4}:{x4}:{x1-4}:{x4}:{x3}:{x4}|fe80::{x4}:{x4}|2001:db8::{x0-2}",
        "|host ",
    ),
    _ValueTemplate(
        "card",
        "4{d14}|5{d3} {d4} {d4} {d3}|4{d3}-{d4}-{d4}-{d3}|4{d3}.{d4}.{d4}.{d3}|37{d2} {d6} {d4}",
        "||card |Visa: ",
        _with_luhn_digit,
    ),
    _ValueTemplate(
        "card",
        "4{d15}|5{d3} {d4} {d4} {d4}|4{d12}",
        "card number |credit card: |tarjeta ",
    ),
    _ValueTemplate(
        "phone",
        "+1 ({n1}{d2}) 555-{d4}|+44 20 7946 {d4}|+49 30 {d8}"
        "|({n1}{d2}) {d3}-{d4}|{n1}{d2}-555-{d4}",
        "||call |phone: ",
    ),
    _ValueTemplate(
        "phone",
        "0{d2} {d7}|0{n1} {d2} {d2} {d2} {d2}|555-{d4}|{n3}.555.{d4}",
        "tel. |call us on ",
    ),
    _ValueTemplate("national_id", "{n3}-{n2}-{n4}", "|SSN "),
    _ValueTemplate(
        "national_id", "{n9}|{n3} {n2} {n4}", "SSN: |social security number "
    ),
    _ValueTemplate(
        "iban",
        "DE00{d18}|DE00 {d4} {d4} {d4} {d4} {d2}|GB00 {A4} {d4} {d4} {d4} {d2}|FR00{d23}",
        "|IBAN |account: ",
        _with_iban_digits,
    ),
    _ValueTemplate(
        "secret",
        "AKIA{B16}|ghp_{w36}|sk_live_{w24}|AIza{w35}|xoxb-{d11}-{w24}",
        "||key ",
    ),
    _ValueTemplate(
        "secret",
        "{x12-24}|{x32}|{x40}|{w16-44}|{p8-14}|{a6-9}{d1-3}",
        'password=|passwd: |token = "|api_key="|client_secret: |access_token=',
    ),
    _ValueTemplate("secret", "{w24-48}{d1}|{x32}", "Bearer |the token is "),
    _ValueTemplate(
        None,
        "20{d2}-0{n1}-1{d1}|1{d1}.0{n1}.19{d2}|19{d2}-20{d2}|20{d2} 20{d2}",
        "|on |date: ",
    ),
    _ValueTemplate(
        None,
        "1{d1}:3{d1}|0{d1}:2{d1}:4{d1}|{x2}:{x2}:{x2}|{a2}::{x3}|{n1}:{n2}",
        "|at |time: ",
    ),
    _ValueTemplate(
        None,
        "{n2} {d3} {d3}|{n3}.{d3}.{d3}|{n2-4}.{d2-6}|{n3}-{d3}|{n2} {n2} {n2}",
        "|total: ",
    ),
    _ValueTemplate(
        None, "{n1}{d8}|1{d12}|{d17-24}|97{d1}-{d1}-{d4}-{d4}-{d1}", "|id=|order |ISBN "
    ),
    _ValueTemplate(
        None,
        "{d15}|{d4} {d4} {d4} {d3}",
        "|tracking number |serial ",
        _with_wrong_luhn_digit,
    ),
    _ValueTemplate(
        None,
        "{n3}-{d3}-{d4}|{n3}-{n2}-{n4}|0{d2} {d7}",
        "order |invoice no. |part |ticket ",
    ),
    _ValueTemplate(None, "{n1}.{d1}.3{d2}.{d4}|10.{d1}.1{d4}.{d3}", "|version |build "),
    _ValueTemplate(
        None,
        "{x32}|{x40}|{x64}|{x8}-{x4}-{x4}-{x4}-{x12}",
        "|commit |sha256: |md5=|id: ",
    ),
    _ValueTemplate(
        None,
        "{A16-28}|{A6}_{A8}_{A5}|{a6}-{a7}-20{d2}|{a5}/{a8}/{d4}|{A2}{d2}{B12}",
        "|see ",
    ),
    _ValueTemplate(
        None, "{a6-18}|{A1}{a6-12}|{a5}_{a6}|{a6}{d2}", 'Note: |name = "|mode=|colour: '
    ),
    _ValueTemplate(
        None,
        "required|missing|********|<hidden>|unchanged|${{A8}}",
        "password: |token=",
    ),
    _ValueTemplate(
        None, "{a6-10}({d0-1})|{a4}.{a5-8}|{a3}_{a6}()", "key=|token = |password = "
    ),
    _ValueTemplate(
        None, "//example.org/{a5}/{d4}|//{a6}.example.com/?page={d2}", "https:"
    ),
)


def _fill_mask(mask: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"\{(\w)(\d+)(?:-(\d+))?\}", expand_placeholder, mask)


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    for template in rng.choices(_VALUE_TEMPLATES, k=4):
        prefix = rng.choice(template.leads.split("|"))
        text += " ".join([*rng.choices(_FILLER_WORDS, k=rng.randint(0, 4)), prefix])
        value = template.finish(_fill_mask(rng.choice(template.masks.split("|")), rng))
        if template.kind:
            spans.append(
                {
                    "kind": template.kind,
                    "start": len(text),
                    "end": len(text) + len(value),
                }
            )
        text += (
            value
            + '"' * prefix.endswith('"')
            + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
        )
    return {"text": text, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, deterministic in ``seed``."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    return create_literal_df(
        spark, (_generate_example(rng) for _ in range(count)), schema
    )
