"""Extract features from a candidate span's format and from the surrounding words and characters.

Candidates overlap heavily, so regex matches and prefix sums are computed once over the text and looked up per span.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np

from wallchart.llm.pii.spans import KINDS, Span, is_address
from wallchart.llm.ragged import lengths_to_offsets

CONTEXT_CHARS = 32
_MAX_FEATURE_GROUPS = 8
# Keywords that indicate the kind of value that follows. The last group indicates non-PII values.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|correo|courriel",
    "ip": r"\bip|host|address|server|client|login",
    "card": r"\bcard|visa|amex|credit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|\bcall|mobil|fax|\bcell\b|handy|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": r"pass(?:w|code|phrase)|pwd|bearer|authoriz|contraseña|mot de passe"
    r"|(?:secret|token|(?<![a-z])(?:api|access|secret)?key|(?<![a-z])auth)(?![a-z])",
    "harmless": r"order|invoice|isbn|version|build|commit|sha|md5|checksum|\bid\b|\bref|serial|tracking|total|price",
}
_CONTEXT_KEYWORD_PATTERN = re.compile(
    "|".join(f"(?P<{kind}>{keywords})" for kind, keywords in _CONTEXT_KEYWORDS.items()),
    re.IGNORECASE,
)
# Access key prefixes of some widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-")
_DATE = re.compile(
    r"(?<!\d)(?:(?:19|20)\d\d[-/.][01]?\d[-/.][0-3]?\d|[0-3]?\d[-/.][0-3]?\d[-/.](?:19|20)\d\d)(?!\d)"
)
_DIGIT_GROUP = re.compile("[0-9]+")
_OBFUSCATION_PATTERNS = re.compile("dot", re.IGNORECASE), re.compile(
    " at ", re.IGNORECASE
)
_ASSIGNMENT = re.compile(r"""(?:[=:]|\b(?:is|was)(?= ))["' ]{0,3}""")
_LUHN_DOUBLES = np.array([sum(divmod(2 * digit, 10)) for digit in range(10)])


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.ip_address(value).version == 6
    except ValueError:
        return False


# Validators that run on each candidate's string value.
_VALIDATORS = {
    "email": lambda value: value[-2:].isalpha(),
    "ip": lambda value: is_address(value) or ":" in value and _is_ipv6(value),
    "iban": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: value.startswith((*KEY_PREFIXES, "-----BEGIN ")),
}


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _extract_context(
    text: str, start: np.ndarray, end: np.ndarray
) -> tuple[str, np.ndarray]:
    """Return the spans' context windows joined with newline padding, and the offset shift of each span."""
    order = np.argsort(start)
    window_starts = np.maximum(start[order] - CONTEXT_CHARS - 1, 0)
    window_ends = np.maximum.accumulate(end[order]) + 4
    is_new_window = np.append(True, window_starts[1:] > window_ends[:-1])
    padding = "\n" * CONTEXT_CHARS
    windows = [
        padding + text[low:high]
        for low, high in zip(
            window_starts[is_new_window],
            window_ends[np.append(is_new_window[1:], True)],
        )
    ]
    shifts = np.empty_like(start)
    shifts[order] = (
        lengths_to_offsets(list(map(len, windows)))[:-1]
        + CONTEXT_CHARS
        - window_starts[is_new_window]
    )[np.cumsum(is_new_window) - 1]
    return "".join(windows) + padding, shifts


class _CandidateBatch:
    """Vectorized feature extraction for a batch of candidate spans from one text."""

    def __init__(
        self, text: str, kinds: np.ndarray, start: np.ndarray, end: np.ndarray
    ):
        self.text, shifts = _extract_context(text, start, end)
        self.kinds = kinds
        self.start = start + shifts
        self.end = end + shifts
        self.characters = np.frombuffer(self.text.encode("utf-32-le"), "<U1")
        self.is_digit = self._among("0123456789")

    def _among(self, chars: str) -> np.ndarray:
        return np.isin(self.characters.view("<u4"), list(map(ord, chars)))

    def _count(self, mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[self.end] - prefix_sums[self.start]

    def _matches(self, pattern: re.Pattern) -> np.ndarray:
        """Return the start and end offsets of all matches, followed by an empty sentinel match past the last span."""
        return np.array(
            [
                *(match.span() for match in pattern.finditer(self.text)),
                [len(self.text) - 1] * 2,
            ]
        ).T

    def _hold(self, pattern: re.Pattern) -> np.ndarray:
        starts, ends = self._matches(pattern)
        return ends[np.searchsorted(starts, self.start)] <= self.end

    def _pass_luhn(self) -> np.ndarray:
        digits = self.characters[self.is_digit].view("<u4") - ord("0")
        digit_offsets = lengths_to_offsets(self.is_digit)
        is_odd = np.arange(len(digits)) % 2 == 1
        prefix_sums = np.array(
            [
                lengths_to_offsets(np.where(is_doubled, _LUHN_DOUBLES[digits], digits))
                for is_doubled in (~is_odd, is_odd)
            ]
        )
        first = digit_offsets[self.start]
        stop = digit_offsets[self.end]
        return (prefix_sums[stop % 2, stop] - prefix_sums[stop % 2, first]) % 10 == 0

    def _each(self, func: Callable[[str], float], mask: np.ndarray) -> np.ndarray:
        results = np.zeros(len(mask))
        results[mask] = [
            func(self.text[start:end])
            for start, end in zip(self.start[mask], self.end[mask])
        ]
        return results

    def format(self) -> list[np.ndarray]:
        is_kind = {kind: self.kinds == index for index, kind in enumerate(KINDS)}
        length = self.end - self.start
        char_counts = {
            chars: self._count(self._among(chars)) for chars in (*" .-/()+@_:", "[{<$")
        }
        starts, ends = self._matches(_DIGIT_GROUP)
        first_group = np.searchsorted(ends, self.start, "right")
        n_groups = np.searchsorted(starts, self.end) - first_group
        group_offsets = np.arange(_MAX_FEATURE_GROUPS)[:, None]
        sizes = (ends - starts)[
            first_group + np.minimum(group_offsets, np.maximum(n_groups - 1, 0))
        ] * (n_groups > 0)

        is_valid = is_kind["card"] & self._pass_luhn() | is_kind["phone"] & (
            char_counts["("] == char_counts[")"]
        )
        is_valid |= is_kind["ssn"] & (n_groups == 3) & (sizes[0] == 3) & (sizes[1] == 2)
        for kind, validator in _VALIDATORS.items():
            is_valid |= (
                self._each(
                    validator,
                    is_kind[kind] & ((kind != "ip") | (char_counts[" "] == 0)),
                )
                > 0
            )
        return [
            *is_kind.values(),
            *(is_valid, length, self._each(_entropy, is_kind["secret"])),
            *(
                self._count(is_case(self.characters)) / length
                for is_case in (np.strings.isupper, np.strings.islower)
            ),
            *(
                self._count(self.is_digit),
                n_groups,
                sizes.min(axis=0),
                sizes.max(axis=0),
                sizes[0],
                sizes[-1],
            ),
            self.characters.view("<u4")[starts[first_group]] * (n_groups > 0),
            *char_counts.values(),
            sum(char_counts[separator] > 0 for separator in " .-/"),
            *map(self._hold, (_DATE, *_OBFUSCATION_PATTERNS)),
        ]

    def _neighbour(self, positions: np.ndarray, direction: int) -> list[np.ndarray]:
        """Return features of the character adjacent to each span.

        The last feature encodes whether the number continues: 0 if not, 1 after a single space, 2 otherwise.
        """
        is_separator = self._among(" ()./,:-")
        is_space = self._among(" ")
        continuation = np.zeros(len(positions))
        only_separators = np.ones(len(positions), bool)
        for gap in range(4):
            continuation += (
                only_separators & self.is_digit[positions + gap * direction]
            ) * (2 - ((gap == 1) & is_space[positions]))
            only_separators &= is_separator[positions + gap * direction]
        adjacent_chars = self.characters[positions]
        punctuation_flags = (
            self._among(chars)[positions] for chars in ("+(-_", "@", ":")
        )
        return [
            np.strings.isalnum(adjacent_chars),
            np.strings.isspace(adjacent_chars),
            *punctuation_flags,
            continuation,
        ]

    def context(self) -> list[np.ndarray]:
        keywords = [
            (0, 0, -1),
            *(
                (*match.span(), list(_CONTEXT_KEYWORDS).index(match.lastgroup))
                for match in _CONTEXT_KEYWORD_PATTERN.finditer(self.text)
            ),
        ]
        starts, ends, kinds = np.array(keywords).T
        nearest = np.searchsorted(ends, self.start, "right") - 1
        distance = np.where(
            self.start - starts[nearest] <= CONTEXT_CHARS,
            self.start - ends[nearest],
            CONTEXT_CHARS,
        )
        return [
            np.where(kinds[nearest] == self.kinds, distance, CONTEXT_CHARS),
            np.where(kinds[nearest] != self.kinds, distance, CONTEXT_CHARS),
            np.isin(self.start, self._matches(_ASSIGNMENT)[1]),
            *self._neighbour(self.start - 1, -1),
            *self._neighbour(self.end, 1),
        ]


def extract_text_features(text: str, candidates: np.ndarray) -> np.ndarray:
    """Return one feature row per column of ``candidates``, where each column is ``(kind index, start, end)``."""
    batch = _CandidateBatch(text, *candidates)
    return np.ascontiguousarray(
        np.array(batch.format() + batch.context(), np.float32).T
    )


def concat_texts(texts: list[str]) -> tuple[str, np.ndarray]:
    """Join texts with enough padding to isolate their context windows. Return the result and each text's offset."""
    padding = "\n" * (CONTEXT_CHARS + 1)
    return (
        padding.join(texts),
        lengths_to_offsets([len(text) + len(padding) for text in texts])[:-1],
    )


def extract_features(candidates: list[tuple[str, Span]]) -> np.ndarray:
    """Return one feature row per ``(text, span)`` pair."""
    texts = list(dict.fromkeys(text for text, _ in candidates))
    combined_text, offsets = concat_texts(texts)
    offset_by_text = dict(zip(texts, offsets.tolist()))
    rows = [
        (KINDS.index(kind), offset_by_text[text] + start, offset_by_text[text] + end)
        for text, (kind, start, end) in candidates
    ]
    return extract_text_features(combined_text, np.array(rows).T)
