"""Linear-time HTML tokenizer. The standard library's parser is quadratic on unclosed markup."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# An opened comment, tag or declaration always matches, consuming the rest of the page if it is never closed.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
# End-tag patterns for raw text elements, in which "<" does not start a tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"(?i)</{name}[\s/>]")
    for name in ("script", "style", "textarea", "title")
}
# No code point has this many digits, and far longer numbers exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Tag(NamedTuple):
    """An HTML start or end tag. ``attributes`` is None for end tags."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield the page's tags and text, decoding character references in the text. Comments and raw text are skipped."""
    page = _OVERSIZED_CHAR_REF_PATTERN.sub("�", page.removeprefix("﻿"))
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        yield html.unescape(page[pos : match.start()])
        pos = match.end()
        name = (match["name"] or "").lower()
        if match["slash"]:
            yield Tag(name, None)
        elif name:
            yield Tag(
                name,
                {
                    key.lower(): "".join(value)
                    for key, *value in _ATTRIBUTE_PATTERN.findall(match["rest"])
                },
            )
            if _SELF_CLOSING_PATTERN.search(match["rest"]):
                yield Tag(name, None)
            elif name in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[name].search(page, pos)
                pos = end_match.start() if end_match else len(page)
    yield html.unescape(page[pos:])
