"""Strict PII matching, candidate span generation and feature extraction for the span classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from cartwake.llm.boosting import NUM_BINS


class Span(NamedTuple):
    """A text range from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    normalized = re.sub("[^0-9A-Za-z]+", "", value)
    return (
        int(
            "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]) or 0
        )
        % 97
    )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


# Formats that are always redacted, as (pattern, validator) pairs. A match can only start at the
# end of the previous match or at the start of a run of its leading characters. Anchoring the
# patterns there keeps the search linear on long runs.
STRICT_FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 14 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}

_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_SECRET_NAMES_PATTERN = "password|passwd|passphrase|pwd|secret|token|key"
_MONTHS_PATTERN = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"


class CandidateGenerator(NamedTuple):
    """A permissive pattern whose first capture group is a candidate of the given kind.

    ``trigger`` is a prefilter: only texts that match it are searched. It uses no lookaround, so
    Arrow can evaluate it on a whole batch in one pass.
    """

    kind: str
    trigger: str
    pattern: re.Pattern


def _make_generator(kind: str, trigger: str, pattern: str) -> CandidateGenerator:
    return CandidateGenerator(
        kind, f"(?i:{trigger})", re.compile(pattern, re.IGNORECASE | re.ASCII)
    )


CANDIDATE_GENERATORS = (
    _make_generator(
        "mailbox",
        rf"{_AT_PATTERN}[\w-]+{_DOT_PATTERN}[\w-]",
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+(?: dot \w{{1,32}}+)?{_AT_PATTERN}"
        rf"(?:[\w-]{{1,63}}+{_DOT_PATTERN}){{1,4}}[a-z]{{2,12}})\b",
    ),
    _make_generator(
        "telephone", r"\d\d", r"(?<![\w+])(\+?\(?\d(?:[ ()./-]{0,2}\d){6,14})(?!\w)"
    ),
    _make_generator(
        "identity", r"\d{4}", r"(?<![\w-])(\d{3}[ -]?\d{2}[ -]?\d{4})(?![\w-])"
    ),
    _make_generator("identity", r"[a-z]\d{6}", r"\b([a-z]{1,2}\d{6,9}[a-z]?)\b"),
    _make_generator("account", r"\d{4}", r"\b(?=(\d{4}(?:[ .-]?\d{4}){3})\b)"),
    _make_generator(
        "account",
        r"[a-z]{2}\d\d",
        r"\b((?-i:[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?))\b",
    ),
    _make_generator(
        "device",
        r"[0-9a-f][:-][0-9a-f]{0,4}[:-][0-9a-f]",
        r"(?<![\w:-])([0-9a-f]{1,4}(?:(?:::?|-)[0-9a-f]{1,4}){2,7})(?![\w-])",
    ),
    _make_generator(
        "birthday",
        r"\d{4}",
        r"\b(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}"
        rf"|(?:\d\d? (?:{_MONTHS_PATTERN})[a-z]{{0,6}}|(?:{_MONTHS_PATTERN})[a-z]{{0,6}} \d\d?,) \d{{4}})\b",
    ),
    _make_generator(
        "secret",
        rf"""(?:{_SECRET_NAMES_PATTERN})["']? ?[:=]""",
        rf"""(?:{_SECRET_NAMES_PATTERN})["']? ?[:=] ?["']?([^\s"',;]{{4,}}+)""",
    ),
    _make_generator(
        "secret",
        r"\d[a-z_]|[a-z_]\d|(?-i:[A-Z]{20})",
        r"(?<![\w-])((?=[\w-]*?(?:\d[a-z_]|[a-z_]\d))[\w-]{20,}+|(?-i:[A-Z]{20,}+))",
    ),
)
PII_KINDS = tuple(
    dict.fromkeys(
        [*STRICT_FORMATS, *(generator.kind for generator in CANDIDATE_GENERATORS)]
    )
)
STRICT_TRIGGER_PATTERN = "[0-9@]"

# Nearby keywords that suggest a span's PII kind, or that it is not PII.
CONTEXT_KEYWORDS = {
    "mailbox": "mail email contact write reach",
    "telephone": "call phone tel telephone mobile cell fax dial telefon",
    "identity": "ssn social security passport licence license taxpayer",
    "account": "card visa mastercard credit iban bank account transfer",
    "device": "mac ip ipv address device host client",
    "birthday": "born birth birthday dob geboren",
    "secret": f"{_SECRET_NAMES_PATTERN.replace('|', ' ')} bearer auth authorization credential",
    "harmless": """order invoice serial isbn version build commit sha checksum hash sku part total
        ticket tracking ref page pages published updated released time""",
}
# Provider-specific access key prefixes.
API_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
)
_CONTEXT_KEYWORD_SETS = [
    frozenset(words.split()) for words in CONTEXT_KEYWORDS.values()
]
_CONTEXT_CHARS = 40


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each strict format that pass validation."""
    for kind, (pattern, is_valid) in STRICT_FORMATS.items():
        if kind != "email" or "@" in text:
            matches = (match for match in pattern.finditer(text) if is_valid(match[0]))
            yield from (Span(kind, *match.span()) for match in matches)


def generate_candidates(
    text: str, generator_index: int
) -> Iterator[tuple[Span, bytes]]:
    """Yield candidate spans and their features for one of :data:`CANDIDATE_GENERATORS`."""
    kind, _, pattern = CANDIDATE_GENERATORS[generator_index]
    for match in pattern.finditer(text):
        span = Span(kind, *match.span(1))
        yield span, _extract_features(text, span, generator_index)


def _extract_features(text: str, span: Span, generator_index: int) -> bytes:
    one_hot = (index == generator_index for index in range(len(CANDIDATE_GENERATORS)))
    format_features = _extract_format_features(text[span.start : span.end])
    context_features = _extract_context_features(text, span)
    return bytes(
        min(int(feature), NUM_BINS - 1)
        for feature in (*one_hot, *format_features, *context_features)
    )


def _extract_format_features(value: str) -> tuple[int, ...]:
    groups = re.findall("[0-9]+", value) or [""]
    digits = "".join(groups)
    lengths = list(map(len, groups))
    return (
        len(value) // 2,
        *(
            len(digits),
            len(groups),
            lengths[0],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        *(value.count(separator) for separator in " -.:/"),
        sum(map(value.count, "([{")),
        8 * sum(map(str.isupper, value)) // len(value),
        8 * sum(map(str.islower, value)) // len(value),
        len(set(value)) // 2,
        value.startswith(("0", "+", "(0")),
        value.startswith(API_KEY_PREFIXES),
        sum(len(group) == 4 and "1900" <= group <= "2099" for group in groups),
        len(digits) == 16 and passes_luhn(digits),
        len(value) <= 48 and value[:2].isalpha() and iban_remainder(value) == 1,
        value.lower().count("dot") + value.count("@"),
    )


def _extract_context_features(text: str, span: Span) -> tuple[int, ...]:
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    words = re.findall("[a-z]+", left_context.lower())[::-1]
    keyword_distances = (
        next((i for i, word in enumerate(words) if word in keywords), NUM_BINS)
        for keywords in _CONTEXT_KEYWORD_SETS
    )
    follows_number = re.search(r"[0-9][ ,./-]?$", left_context) is not None
    precedes_number = (
        re.match(r"[ ,./-]?[0-9]", text[span.end : span.end + 2]) is not None
    )
    return *keyword_distances, follows_number, precedes_number


FEATURE_COUNT = len(_extract_features("0", Span("", 0, 1), 0))
