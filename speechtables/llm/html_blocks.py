"""Parse an HTML page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure body text, as opposed to page layout.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
LAYOUT_TAGS = frozenset(["div", "td"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open blocks it implicitly closes. Any block tag also closes a paragraph or heading.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer "
    "gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier class names that describe an element's features or topic, such as "has-sidebar" or "tag-cookies".
MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]", re.IGNORECASE
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LINK_ENTRY_RATIO = 0.8
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same tag and class path from the root, with statistics on their direct text."""

    parent: TagPath | None = None
    tag: str = ""
    name: str | int = ""
    article: TagPath | None = None
    in_main: bool = False
    named_content: bool = False
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


class _Element(NamedTuple):
    tag: str
    words: set[str]
    path: TagPath
    block_depth: int
    in_link: bool
    # Why the text is suppressed: "hidden", "furniture" (boilerplate), or "form", which may still wrap a whole page.
    silenced: str


class BlockParser(HTMLParser):
    """Collects ``blocks`` of readable text in document order, and their ``paths``, with parents before children.

    ``around_headline`` holds the attribute words of the first ``article`` or ``h1`` and its ancestors. Words in
    the ``harmless`` allowlist are not treated as boilerplate markers.
    """

    def __init__(self, html: str, harmless: Set[str] = frozenset()) -> None:
        super().__init__()
        self.around_headline: set[str] | None = None
        self._harmless = harmless
        root = TagPath()
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [_Element("", set(), root, 0, False, "")]
        self._n_open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._n_pending_link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].silenced:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                (open_tag := self._open[-1].path.tag) == "p"
                or open_tag in HEADINGS
                or open_tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_from(self._open[-1].block_depth)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        words = _extract_attribute_words(tag, attributes) - self._harmless
        path, depth = parent.path, parent.block_depth
        if tag in BLOCK_TAGS:
            name = attributes.get("class", "")
            if tag in LAYOUT_TAGS:
                # Unnamed layout elements may hold unrelated content, so give each a unique number.
                name = (
                    name
                    or attributes.get("id")
                    or attributes.get("role")
                    or len(self.paths)
                )
            path = self._step(
                path,
                tag,
                name,
                "main" in (tag, attributes.get("role")),
                bool(words & CONTENT_WORDS),
            )
            depth = len(self._open)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        self._open.append(
            _Element(
                tag,
                words,
                path,
                depth,
                in_link,
                _get_suppression_reason(parent, tag, attributes, words),
            )
        )
        self._n_open[tag] += 1
        if tag in ("article", "h1") and self.around_headline is None:
            self.around_headline = {
                word for element in self._open for word in element.words
            }

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth].tag != tag:
            depth -= 1
        self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.silenced:
            self._pending.append(data)
            if element.in_link:
                self._n_pending_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _step(
        self,
        parent: TagPath,
        tag: str,
        name: str | int = "",
        is_main: bool = False,
        is_content: bool = False,
    ) -> TagPath:
        path = self.paths.get((parent, tag, name))
        if path is None:
            hints = (
                parent.article,
                parent.in_main or is_main,
                parent.named_content or is_content,
            )
            path = self.paths[parent, tag, name] = TagPath(parent, tag, name, *hints)
            if tag == "article" and not parent.article:
                path.article = path
        path.n_elements += 1
        return path

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            self._n_open[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            path = self._open[-1].path
            if isinstance(path.name, int):
                path = self._step(path.parent, path.tag)
            # Assign entries with high link density to an "a" child path to separate them from content lists.
            if self._n_pending_link_chars > LINK_ENTRY_RATIO * len(
                text
            ) and path.tag not in HEADINGS | {"p"}:
                path = self._step(path, "a")
            path.n_link_chars += self._n_pending_link_chars
            self.blocks.append((path, text))
        self._pending, self._n_pending_link_chars = [], 0


def _extract_attribute_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's class, role and id. Heading ids are skipped, as they only repeat the text."""
    sources = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    names = [
        name
        for source in sources
        if source in attributes
        for name in attributes[source].split()
    ]
    return {
        word.lower()
        for name in names
        if not MODIFIER_NAME_PATTERN.search(name)
        for word in NAME_WORD_PATTERN.findall(name)
    }


def _get_suppression_reason(
    parent: _Element, tag: str, attributes: dict[str, str], words: set[str]
) -> str:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        parent.silenced == "hidden"
        or tag in IGNORED_TAGS
        or hidden
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return "hidden"
    if "main" in (tag, attributes.get("role")):
        return ""
    markers = (
        BOILERPLATE_TAGS & {tag}
        if parent.path.tag == "pre"
        else BOILERPLATE_TAGS & {tag} | BOILERPLATE_WORDS & words
    )
    if parent.path.article or words & CONTENT_WORDS - {"main"}:
        markers -= {"header"}
    if markers - {"form"} or parent.silenced == "furniture":
        return "furniture"
    if parent.silenced and (tag == "article" or words & CONTENT_WORDS):
        return ""
    return "form" if markers else parent.silenced
