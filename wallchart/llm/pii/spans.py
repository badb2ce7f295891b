"""The spans that are always personal data, and the wider net of candidates that a model has to judge.

All patterns run in time linear in the text, however long its runs of letters or digits are.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban", "secret")

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_NUMBER_GROUPS = re.compile(r"[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_OBFUSCATED_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
    re.IGNORECASE,
)
_EMAIL_MARKERS = ("@", "at]", "at)", "AT]", "AT)", " dot ", " DOT ")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ASSIGNED_VALUE = re.compile(r"""[=:] {0,2}["']?([^\s"',;=:]{5,}[^\s"',;=:.])""")
_SECRET_KEYWORDS = ("assword", "asscode", "assphrase", "key", "token", "secret")
_SECRET_IN_PROSE = re.compile(
    rf"""(?:{"|".join(_SECRET_KEYWORDS)}) (?:is|was) ["']?([^\s"',;]{{3,}}[^\s"',;.])"""
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:([^\s/@]++)@")
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE [A-Z ]++-----(?:[^-]++|-(?!-))*+-----END [A-Z ]++-----"
)
_CODE_LIKE = re.compile(r"[0-9]|[A-Z]{8}")
_OPAQUE_TOKEN = re.compile(r"(?<![\w-])[A-Za-z0-9_-]{20,}+(?!\w)")
# Allowed digit counts for each numeric PII kind.
_DIGIT_COUNTS = {
    "ip": range(4, 13),
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_MAX_DIGIT_GROUPS = 7
_GROUP_BATCH_SIZE = 4096


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_address(value: str) -> bool:
    """Return whether ``value`` is an IPv4 address: four dot-separated numbers, each at most 255."""
    octets = (octet.lstrip("0") for octet in value.split("."))
    return bool(_DOTTED_QUAD.fullmatch(value)) and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _find_emails(text: str) -> Iterator[Span]:
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def certain_spans(text: str) -> list[Span]:
    """Find plain email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of the same kind are leftmost and non-overlapping. Substrings of an invalid match are not retried.
    """
    spans = list(_find_emails(text))
    if _DIGITS.search(text):
        rules = (
            ("ip", _DOTTED_QUAD, is_address),
            (
                "card",
                _DIGIT_RUN,
                lambda value: 14 <= len(digits := extract_digits(value)) <= 19
                and passes_luhn(digits),
            ),
            (
                "phone",
                _INTERNATIONAL_PHONE,
                lambda value: 10 <= len(extract_digits(value)) <= 15,
            ),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sort_spans(spans)


def find_numeric_candidates(text: str) -> Iterator[np.ndarray]:
    """Yield sequences of adjacent digit groups as candidates for every kind that allows their digit count.

    Numeric tables produce several candidates per group, so they are batched in arrays with rows kind index, start, end.
    """
    runs = [
        run.span()
        for run in _NUMBER_GROUPS.finditer(text)
        if run.end() - run.start() > 3
    ]
    groups = (
        (run_id, *group.span())
        for run_id, run in enumerate(runs)
        for group in _DIGITS.finditer(text, *run)
    )
    run_ids, starts, ends = np.fromiter(groups, (np.int64, 3)).T
    digit_offsets = np.append(0, np.cumsum(ends - starts))
    has_phone_prefix = np.fromiter(
        (text.endswith(("+", "("), 0, start) for start in starts.tolist()), bool
    )
    for batch_start in range(0, len(run_ids), _GROUP_BATCH_SIZE):
        first, offset = np.mgrid[
            batch_start : min(batch_start + _GROUP_BATCH_SIZE, len(run_ids)),
            :_MAX_DIGIT_GROUPS,
        ]
        first, last = (
            first[first + offset < len(run_ids)],
            (first + offset)[first + offset < len(run_ids)],
        )
        n_digits = (digit_offsets[last + 1] - digit_offsets[first]) * (
            run_ids[first] == run_ids[last]
        )
        candidates = []
        for kind, counts in _DIGIT_COUNTS.items():
            is_match = (
                (n_digits >= counts.start)
                & (n_digits < counts.stop)
                & ((kind != "ip") | (last - first == 3))
            )
            start = starts[first[is_match]] - (
                has_phone_prefix[first[is_match]] & (kind == "phone")
            )
            candidates.append(
                [np.full(len(start), KINDS.index(kind)), start, ends[last[is_match]]]
            )
        yield np.hstack(candidates)


def find_text_candidates(text: str) -> set[Span]:
    """Find alphanumeric candidates: email addresses (possibly obfuscated), IPv6 addresses, IBANs and credentials."""
    spans = set()
    if any(marker in text for marker in _EMAIL_MARKERS):
        spans.update(
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        )
    if ":" in text or "=" in text:
        spans.update(Span("ip", *match.span()) for match in _IPV6.finditer(text))
        for pattern in (_ASSIGNED_VALUE, _URL_PASSWORD):
            spans.update(
                Span("secret", *match.span(1)) for match in pattern.finditer(text)
            )
    if any(keyword in text for keyword in _SECRET_KEYWORDS):
        spans.update(
            Span("secret", *match.span(1)) for match in _SECRET_IN_PROSE.finditer(text)
        )
    if _CODE_LIKE.search(text):
        spans.update(Span("iban", *match.span()) for match in _IBAN.finditer(text))
        for pattern in (_OPAQUE_TOKEN, _PRIVATE_KEY):
            spans.update(
                Span("secret", *match.span()) for match in pattern.finditer(text)
            )
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Whatever might be personal data. Candidates overlap freely, and most are harmless."""
    numeric_spans = {
        Span(KINDS[kind], *span)
        for batch in find_numeric_candidates(text)
        for kind, *span in batch.T.tolist()
    }
    return sort_spans(numeric_spans | find_text_candidates(text))
