"""Parse an HTML page into an outline of branches (container elements) and their text blocks.

Boilerplate identifiable from the markup alone is removed here: scripts, controls, hidden elements,
and branches whose tag, role, class or id marks them as a menu, advert, comment or similar. The
style tree cannot detect these when their text varies between pages or a site has only one page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption legend li p pre summary tbody td tfoot th thead"
    " tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu"
    " nav ol section table ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer menu nav object select svg template"
    " video".split()
)
# Maps a start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th"}
)

# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter"
    " notice pager pagination popup promo related replies reply search share sharing side sidebar"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*")

# Every regex alternative can terminate at end of input, so unclosed markup is never rescanned.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    |(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits. Truncating to eight is safe, as no valid code
# point has that many.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Branch(NamedTuple):
    """A container element in the page outline.

    Attributes:
        node: the style tree node id, shared by matching elements across a site's pages.
        parent: the index of the parent in the page's branch list; -1 for the root.
        style: a hash of the ordered child labels, representing the element's layout.
        in_article: whether the markup places it within an article or the main content.
    """

    node: int
    parent: int
    style: int
    in_article: bool


class TextBlock(NamedTuple):
    """A block of text and the index of its nearest enclosing branch."""

    branch: int
    text: str


OUTLINE_TYPE = (
    "struct<branches: array<struct<node: long, parent: int, style: long, in_article: boolean>>,"
    " blocks: array<struct<branch: int, text: string>>>"
)


def parse_outline(html: str) -> tuple[list[Branch], list[TextBlock]]:
    """Return non-empty branches (parents first) and text blocks (in page order) for any string."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.add_text(html[position:])
    return parser.finish()


@dataclass(eq=False)
class _Element:
    """A candidate branch. ``suspect`` is set if its tag or attributes suggest boilerplate."""

    label: str
    parent: _Element | None
    suspect: bool = False
    within: frozenset[str] = frozenset()
    holds: set[str] = field(default_factory=set)
    children: list[_Element] = field(default_factory=list)
    chars: int = 0


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, including state inherited from its ancestors."""

    tag: str
    element: _Element
    nearest_block: int = 0
    hidden: bool = False


class _PageParser:
    """An event-driven HTML parser that infers missing end tags the way browsers do."""

    def __init__(self) -> None:
        self._elements = [_Element("", None)]
        self._open = [_OpenElement("", self._elements[0])]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[tuple[_Element, str]] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            self._linked += len("".join(text.split())) if self._places["a"] else 0
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.end("p", implied=True)
            while self._open[self._open[-1].nearest_block].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_from(self._open[-1].nearest_block)
        if is_block or tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if is_block or not (
            tag in _VOID_TAGS or attributes.endswith(("/", "/ ")) and tag != "a"
        ):
            self._enter(tag, attributes, is_block)

    def end(self, tag: str, implied: bool = False) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        stack_indices = self._places[tag]
        if stack_indices and (
            is_block
            or tag in _NON_CONTENT_TAGS
            or stack_indices[-1] > self._open[-1].nearest_block
        ):
            self._close_from(stack_indices[-1])
        elif stack_indices:
            # Closing an inline element from inside a nested block leaves that block open.
            stack_index = stack_indices.pop()
            self._open[stack_index] = self._open[stack_index]._replace(tag="")
        elif is_block and not implied:
            self._end_block()

    def finish(self) -> tuple[list[Branch], list[TextBlock]]:
        self._end_block()
        root = self._elements[0]
        for element in reversed(self._elements[1:]):
            element.parent.chars += element.chars
            element.parent.holds |= element.holds

        node_ids = {root: 0}
        branch_indices = {None: -1}
        branches = []
        for element in self._elements:
            # Some sites wrap the whole page in a form or in an element named after the sidebar.
            is_wrapper = "main" in element.holds or (
                "h1" in element.holds and 2 * element.chars > root.chars
            )
            if (
                element in node_ids
                and element.chars
                and (is_wrapper or not element.suspect)
            ):
                node_ids |= _assign_child_node_ids(node_ids[element], element.children)
                style = _hash(*(child.label for child in element.children))
                branch_indices[element] = len(branches)
                in_article = (
                    "article" if "article" in root.holds else "main"
                ) in element.within
                branches.append(
                    Branch(
                        node_ids[element],
                        branch_indices[element.parent],
                        style,
                        in_article,
                    )
                )
        return branches, [
            TextBlock(branch_indices[owner], text)
            for owner, text in self._blocks
            if owner in branch_indices
        ]

    def _enter(self, tag: str, attributes: str, is_block: bool) -> None:
        enclosing = self._open[-1]
        element = enclosing.element
        in_article = "article" in element.within
        keywords, hidden = (
            _parse_attributes(tag, attributes, in_article)
            if attributes
            else ([], False)
        )
        is_header = (
            tag == "header" or "header" in keywords
        ) and _ARTICLE_WORDS.isdisjoint(keywords)
        is_site_header = is_header and not element.within
        maybe_boilerplate = (
            is_site_header
            or tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(keywords)
        )
        hidden = hidden or enclosing.hidden or tag in _NON_CONTENT_TAGS
        if not is_block:
            in_code = self._places["pre"] or self._places["code"]
            hidden = tag not in ("html", "body") and (
                hidden or maybe_boilerplate and not in_code
            )
        elif not hidden and (tag in _CONTAINER_TAGS or keywords):
            content_tags = element.within | ({tag} & {"article", "main"})
            element = _Element(
                " ".join([tag, *keywords]), element, maybe_boilerplate, content_tags
            )
            element.parent.children.append(element)
            self._elements.append(element)
        if tag in ("article", "main", "h1") and not hidden:
            element.holds.add(tag)
        nearest_block = len(self._open) if is_block else enclosing.nearest_block
        self._places[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, element, nearest_block, hidden))

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._open[-1].nearest_block:
            self._end_block()
        while len(self._open) > stack_index:
            if tag := self._open.pop().tag:
                self._places[tag].pop()

    def _end_block(self) -> None:
        words = "".join(self._pieces).split()
        link_chars = self._linked
        self._pieces, self._linked, self._after_break = [], 0, False
        if not words:
            return
        text = " ".join(words)
        element = self._open[-1].element
        is_heading = self._open[self._open[-1].nearest_block].tag in _HEADING_TAGS
        is_link_dense = 3 * link_chars > 2 * (len(text) - len(words) + 1)
        if is_heading or not is_link_dense or "article" in element.within:
            self._blocks.append((element, text))
            element.chars += len(text)


def _parse_attributes(
    tag: str, attributes: str, in_article: bool
) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, role and id, and whether it is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids and hyphenated article section ids, which are usually slugs of the title.
    is_anchor = tag in _HEADING_TAGS or (
        in_article and tag == "section" and "-" in values.get("id", "")
    )
    keyword_attrs = ("class", "role") if is_anchor else ("class", "role", "id")
    keyword_text = _MODIFIER_CLASS.sub(
        "", " ".join(values.get(name, "") for name in keyword_attrs)
    )
    hidden = "hidden" in values or values.get("aria-hidden") == "true"
    hidden = hidden or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return sorted({word.lower() for word in _NAME_WORD.findall(keyword_text)}), hidden


def _assign_child_node_ids(
    parent_id: int, children: list[_Element]
) -> dict[_Element, int]:
    """Hash each child's parent id, label, and position and count among same-label siblings."""
    label_counts = Counter(child.label for child in children)
    seen_counts = Counter()
    node_ids = {}
    for child in children:
        seen_counts[child.label] += 1
        node_ids[child] = _hash(
            parent_id, child.label, seen_counts[child.label], label_counts[child.label]
        )
    return node_ids


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest(repr(parts)) >> 1
