"""Generates candidate PII spans and extracts numeric features for each.

No pattern backtracks or recurses over an unbounded run of characters, so matching takes linear time
even when a text is one long word or number.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from examlake.llm.expressions import bind_once, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


class CandidatePattern(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidates of one PII kind.

    Matches of a ``base`` pattern that pass validation are reported regardless of the model's score.
    """

    kind: str
    pattern: str
    base: bool = False


_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidatePattern("ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", base=True),
    CandidatePattern("card", r"\d(?:[ -]?\d){13,}+", base=True),
    CandidatePattern("phone", r"\+\d[ ().\d-]+\d", base=True),
    CandidatePattern(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){1,7}+(?:::)?(?!\w)"
    ),
    CandidatePattern(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b",
    ),
    CandidatePattern(
        "phone",
        r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,8}\b){1,4}(?!\.\d)",
    ),
    CandidatePattern(
        "phone",
        r"(?:\(\d{2,4}\) ?|\d(?<!\d\d)\d{1,4}[ .-])\d{2,8}(?:[ .-]\d{2,4}){0,3}\b",
    ),
    CandidatePattern("national_id", r"\d(?<!\d\d)\d{2}([ -]?)\d{2}\1\d{4}\b"),
    CandidatePattern(
        "iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
    ),
    CandidatePattern(
        "secret", r"""(?<=[=:][ "']{0,2})[^\s"',;=:][^\s"',;]{4,}[^\s"',;.]"""
    ),
    CandidatePattern(
        "secret", r"(?<![\w+/-])(?=[\w+/-]*?(?:\d|[A-Z]{4}))[\w+/-]{16,}+=*+"
    ),
)
# Every candidate contains or follows a match of this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = r"[\d@=:]|[\[(]at[\])]| dot |[A-Z]{4}"

# Keywords that typically precede each PII kind, and keywords that indicate a false positive.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobil|fax",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "passw|pwd|secret|token|key|bearer|auth",
}
_NON_PII_KEYWORDS = "order|invoice|version|release|isbn|serial|tracking|ticket|commit|sha|md5|checksum|build|part"
# Prefixes of common API keys and access tokens.
_SECRET_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abp]-|[sr]k_live_|sk-|eyJ"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _count_matches(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _is_ip(value: Column) -> Column:
    octet = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
    return value.rlike(rf"^(?>{octet}\.){{3}}{octet}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(reverse(regexp_extract_all(value, lit(r"\d"), 0)), luhn_term)
    luhn_sum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), mod97_step) == 1
    )


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: value.contains("@"),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: length(_extract_digits(value)).between(10, 15),
    "national_id": lambda value: ~_extract_digits(value).rlike(
        r"^(?:000|666|9|\d{3}00|\d{5}0000)"
    ),
    "iban": _is_iban,
    "secret": lambda value: value.rlike(f"^(?:{_SECRET_PREFIXES})"),
}

# Count features count matches within the span; shape features test the span or its context.
_COUNT_FEATURE_PATTERNS = (
    r"\d",
    "[a-z]",
    "[A-Z]",
    " ",
    r"\.",
    "-",
    ":",
    "/",
    r"\d+",
    r"[^\w .:/-]",
)
_SHAPE_FEATURE_PATTERNS = {
    "value": (
        r"^\+",
        r"[(\[]",
        "^0",
        "^[3-6]",
        r"\d{9}",
        r"^[\p{XDigit}-]++$",
        r"^(?:(?:19|20)\d\d\D|\d\d?\D\d\d?\D(?:19|20)\d\d)",
        r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$",
        r"^\d{3}-\d\d-\d{4}$",
        "::",
    ),
    "before": (
        r"\w\z",
        r"\w[.:/@-]\z",
        r"[\d)] \z",
        r"""[=:][ "']*\z""",
        rf"(?i)(?:{_NON_PII_KEYWORDS})\w*\W+(?:\w+\W+)?\z",
    ),
    "after": (r"^\w", r"^[.:/@-]\w", r"^ \d"),
}


def _extract_matches(text: Column, candidate_pattern: CandidatePattern) -> Column:
    """Return a struct of the pattern's matches and the gaps before, between and after them."""

    def with_gaps(values: Column) -> Column:
        return struct(
            lit(candidate_pattern.kind).alias("kind"),
            lit(candidate_pattern.base).alias("base"),
            values.alias("values"),
            when(size(values) > 0, split(text, candidate_pattern.pattern)).alias(
                "gaps"
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(candidate_pattern.pattern), 0), with_gaps
    )


def _case_by_kind(kind: Column, cases: dict[str, Column]) -> Column:
    return coalesce(*(when(kind == name, case) for name, case in cases.items()))


def _matches_to_spans(found: Column) -> Column:
    """Convert one pattern's matches to spans, using cumulative gap and match lengths as offsets."""
    values, gaps = found["values"], found["gaps"]
    strides = transform(values, lambda value, i: length(gaps[i]) + length(value))

    def build_span(end: Column, i: Column) -> Column:
        valid_by_kind = {
            kind: validator(values[i]) for kind, validator in _VALIDATORS.items()
        }
        before = concat_ws("", get(values, i - 1), gaps[i])
        after = concat_ws("", gaps[i + 1], get(values, i + 1))
        return struct(
            found.kind.alias("kind"),
            (end - length(values[i])).alias("start"),
            end.alias("end"),
            found.base.alias("base"),
            _case_by_kind(found.kind, valid_by_kind).alias("valid"),
            values[i].alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(after, lit(CONTEXT_CHARS)).alias("after"),
        )

    return transform(prefix_scan(strides, operator.add), build_span)


def find_candidates(text: Column) -> Column:
    """Return an array of all candidate spans in ``text``. Spans may overlap.

    Each struct holds the ``kind``, the ``start`` and ``end`` offsets in code points, whether it
    came from a ``base`` pattern, whether it is ``valid`` according to its kind's validator, the
    matched ``value``, and the context ``before`` and ``after`` it.
    """
    matches = array(
        *(_extract_matches(text, pattern) for pattern in CANDIDATE_PATTERNS)
    )
    candidates = flatten(transform(matches, _matches_to_spans))
    return when(text.rlike(_PREFILTER_PATTERN), candidates).otherwise(array())


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an integer array."""
    value = candidate["value"]
    has_keyword_by_kind = {
        kind: candidate.before.rlike(rf"(?i)(?:{keywords})\w*\W+(?:\w+\W+){{0,2}}\z")
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    }
    feature_cols = (
        *(candidate.kind == kind for kind in PII_KINDS),
        candidate.valid,
        _case_by_kind(candidate.kind, has_keyword_by_kind),
        length(value),
        *(_count_matches(value, pattern) for pattern in _COUNT_FEATURE_PATTERNS),
        *(
            candidate[field].rlike(shape)
            for field, shapes in _SHAPE_FEATURE_PATTERNS.items()
            for shape in shapes
        ),
    )
    return array(*(feature.cast("int") for feature in feature_cols))
