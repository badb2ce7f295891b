"""Parse HTML into a block-level DOM tree, tolerating unclosed, misnested or truncated markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from wallchart.llm.pages.markup import tokenize_html

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol
    search section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Maps a start tag to (open tags it implicitly closes, container tags that limit the search scope).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus foot footer masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup related replies reply share sharing side
    sidebar social subscribe toolbar widget""".split()
)
# Stop words in class names and ids, which carry no information about an element's content.
_GENERIC_WORDS = frozenset(
    "area bar block box container item list section site slot unit user".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Node:
    """A block element, or a text node (tag ``""``) holding one run of text between block boundaries."""

    tag: str
    parent: "Node | None"
    # Boilerplate score from 0 to 1, based on the markup.
    hint: float = 0.0
    text: str = ""
    link_chars: int = 0
    links: int = 0
    children: list["Node"] = field(default_factory=list)


def _keyword_fraction(keywords: frozenset[str], attributes: dict[str, str]) -> float:
    """Return the fraction of an element's class or id tokens that are in ``keywords``, whichever is higher."""
    fractions = [0.0]
    for names in (
        attributes[key].split() for key in ("class", "id") if key in attributes
    ):
        tokens = _NAME_WORD_PATTERN.findall(
            " ".join(name for name in names if not name.startswith(_STATE_PREFIXES))
        )
        informative_tokens = [
            word for word in map(str.lower, tokens) if word not in _GENERIC_WORDS
        ]
        fractions.append(
            sum(word in keywords for word in informative_tokens)
            / max(len(informative_tokens), 1)
        )
    return max(fractions)


def _boilerplate_score(tag: str, attributes: dict[str, str]) -> float:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return 1.0
    return (
        0.0
        if tag in HEADING_TAGS
        else max(
            _keyword_fraction(_BOILERPLATE_WORDS, attributes), 0.5 * (tag == "form")
        )
    )


def _is_inline_advert(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag not in _BLOCK_TAGS and _keyword_fraction(_ADVERT_WORDS, attributes) >= 0.5
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _DomBuilder:
    """Builds the block tree and counts links. Inline elements create no nodes, so they do not lower text density."""

    def __init__(self) -> None:
        self._nodes = [Node("body", None)]
        self._block = self._nodes[0]
        self._open: list[str] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._unread_from: int | None = None
        self._run: list[str] = []
        self._link_chars = self._links = 0

    def read(self, html: str) -> list[Node]:
        for token in tokenize_html(html):
            if isinstance(token, str):
                self._text(token)
            elif token.attributes is None:
                self._end(token.name)
            else:
                self._start(*token)
        self._end_run()
        return self._nodes

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr") and self._unread_from is None:
            self._end_run()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        self._end_implied_by(tag)
        if self._unread_from is None:
            if (
                tag in _SKIPPED_TAGS
                or _is_hidden(attributes)
                or _is_inline_advert(tag, attributes)
            ):
                self._unread_from = len(self._open)
            elif tag in _BLOCK_TAGS:
                self._end_run()
                self._block = self._add(
                    Node(tag, self._block, _boilerplate_score(tag, attributes))
                )
            elif tag == "a" and "href" not in attributes:
                return
            self._links += tag == "a"
        self._places[tag].append(len(self._open))
        self._open.append(tag)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            tag = self._innermost(HEADING_TAGS) or tag
        elif tag == "p" and self._unread_from is None:
            self._end_run()
        if self._places[tag]:
            while self._pop() != tag:
                pass

    def _text(self, data: str) -> None:
        if self._unread_from is None:
            self._run.append(data)
            self._link_chars += len(data.strip()) if self._places["a"] else 0

    def _end_implied_by(self, tag: str) -> None:
        if (
            self._unread_from is not None
            and self._open[self._unread_from] in _SKIPPED_TAGS
        ):
            return
        if tag in _BLOCK_TAGS:
            for unclosed_tag in (
                ("p", *HEADING_TAGS) if tag in PARAGRAPH_TAGS else ("p",)
            ):
                if self._places[unclosed_tag]:
                    self._end(unclosed_tag)
        tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if (
            innermost_tag := self._innermost([*tags_to_close, *scope_tags])
        ) in tags_to_close:
            self._end(innermost_tag)

    def _innermost(self, tags: Iterable[str]) -> str | None:
        return max(
            (tag for tag in tags if self._places[tag]),
            key=lambda tag: self._places[tag][-1],
            default=None,
        )

    def _pop(self) -> str:
        tag = self._open.pop()
        self._places[tag].pop()
        if self._unread_from == len(self._open):
            self._unread_from = None
        elif self._unread_from is None and tag in _BLOCK_TAGS:
            self._end_run()
            self._block = self._block.parent
        return tag

    def _add(self, node: Node) -> Node:
        self._nodes.append(node)
        node.parent.children.append(node)
        return node

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._add(
                Node(
                    "",
                    self._block,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                    links=self._links,
                )
            )
        self._run.clear()
        self._link_chars = self._links = 0


def parse_page(html: str) -> list[Node]:
    """All nodes in page order, the body first. Scripts, controls, inline adverts and what is hidden are left out."""
    return _DomBuilder().read(html)
