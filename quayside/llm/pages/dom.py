"""Parse HTML into a tree of block elements with text blocks as leaves, and extract per-node features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Open blocks that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_INLINE_CONTENT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
# Tag names and class, id and role tokens that hint at an element's purpose. Their weights are learned.
_CUE_WORDS = {
    "article": "article main",
    "content": "content entry post prose story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tags toc",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "sharing": "share sharing social",
}
# Compound forms of a cue word, such as "sitefooter" or "adbox".
_CUE_TEMPLATES = (
    "{} main{} site{} top{} {}area {}bar {}box {}list {}slot {}wrap".split()
)
_CUE_BY_WORD = {
    template.format(word): cue
    for cue, words in _CUE_WORDS.items()
    for word in words.split()
    for template in _CUE_TEMPLATES
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references this long are not valid code points, and the longest exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_MARKUP_START = re.compile("<[A-Za-z/!?]")


@dataclass
class Node:
    """An element or a text block. `chars` and `link_chars` are totals over its subtree."""

    parent: int
    tag: str
    cues: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    unseen: bool = False
    linked: bool = False
    inline_cues: frozenset[str] = frozenset()


class _TreeBuilder(HTMLParser):
    """A lenient parser that, like browsers, accepts unclosed elements, unmatched end tags and text outside the body."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "#page")]
        self._stack, self._open_tags = [_OpenElement("#page", 0)], Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._inside_unseen_tag():
            self._end_text()
            tags_to_close = _INLINE_CONTENT_TAGS.union(
                _IMPLICITLY_CLOSED_BY.get(tag, ())
            )
            while (open_tag := self.nodes[self._stack[-1].block].tag) in tags_to_close:
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open(tag, dict(attrs))

    def _inside_unseen_tag(self) -> bool:
        return self._stack[-1].unseen and any(
            self._open_tags[tag] for tag in _NON_CONTENT_TAGS
        )

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        names = " ".join(
            [tag, *filter(None, map(attributes.get, ("class", "id", "role")))]
        )
        cues = frozenset(
            filter(
                None, map(_CUE_BY_WORD.get, map(str.lower, _NAME_WORD.findall(names)))
            )
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        skip_text = parent.unseen or is_hidden or tag in _NON_CONTENT_TAGS
        in_link = parent.linked or "href" in attributes
        if tag in _BLOCK_TAGS:
            self._stack.append(_OpenElement(tag, len(self.nodes), skip_text, in_link))
            self.nodes.append(Node(parent.block, tag, cues | parent.inline_cues))
        else:
            self._stack.append(
                _OpenElement(
                    tag, parent.block, skip_text, in_link, cues | parent.inline_cues
                )
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.unseen:
                self._end_text()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append((data, self._stack[-1]))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, since the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start)

    def _end_text(self) -> None:
        """Flush the current text block. Inline adverts get their own leaf so they are classified separately."""
        if self._pieces:
            fragments, self._pieces = self._pieces, []
            self._add_leaf(
                [
                    fragment
                    for fragment in fragments
                    if "advert" not in fragment[1].inline_cues
                ]
            )
            self._add_leaf(
                [
                    fragment
                    for fragment in fragments
                    if "advert" in fragment[1].inline_cues
                ]
            )

    def _add_leaf(self, fragments: list[tuple[str, _OpenElement]]) -> None:
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            sizes = [(len(data.strip()), element) for data, element in fragments]
            dominant_element = max(sizes, key=lambda pair: pair[0])[1]
            chars = sum(size for size, _ in sizes)
            link_chars = sum(size for size, element in sizes if element.linked)
            self.nodes.append(
                Node(
                    dominant_element.block,
                    TEXT,
                    dominant_element.inline_cues,
                    text,
                    chars,
                    link_chars,
                )
            )

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_text()


def parse(html: str | None) -> list[Node]:
    """Return the root and all nodes containing text, in document order, so parents precede their children."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html or ""))
    builder.close()
    for node in builder.nodes[:0:-1]:
        parent = builder.nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
    nodes, index_map = builder.nodes[:1], {0: 0}
    for old_index, node in enumerate(builder.nodes):
        if old_index and node.chars:
            node.parent, index_map[old_index] = index_map[node.parent], len(nodes)
            nodes.append(node)
    return nodes


def path_to_root(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, nearest first, or an empty list if `index` is -1."""
    path = []
    while index >= 0:
        path.append(index)
        index = nodes[index].parent
    return path


def _find_landmarks(nodes: list[Node]) -> tuple[int, int, int]:
    """Locate the headline, its nearest ancestor with paragraphs, and the element with the most paragraph text.

    User comments can be longer than the article, so they do not count as paragraph text.
    """
    headlines = [index for index, node in enumerate(nodes) if node.tag == "h1"]
    headline = max(
        headlines,
        key=lambda index: nodes[index].chars - nodes[index].link_chars,
        default=-1,
    )
    headline_path = path_to_root(nodes, headline)
    wrappers = set(headline_path)
    in_comments = [False] * len(nodes)
    for index, node in enumerate(nodes):
        if index and index not in wrappers and node.tag not in ("body", "main"):
            in_comments[index] = in_comments[node.parent] or "comments" in node.cues
    paragraph_chars = Counter()
    p_tag_chars = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        if node.tag == TEXT and not in_comments[index]:
            paragraph_chars[max(nodes[node.parent].parent, 0)] += (
                node.chars - node.link_chars
            )
        p_tag_chars[node.parent] += (
            node.chars if node.tag == "p" else p_tag_chars[index]
        )
    article_root = next(
        (
            index
            for index in headline_path
            if p_tag_chars[index] and nodes[index].tag != "header"
        ),
        -1,
    )
    return (
        headline,
        article_root,
        max(paragraph_chars, key=paragraph_chars.get, default=-1),
    )


def node_features(nodes: list[Node]) -> list[list[str]]:
    """Return each node's feature names. Features are purely structural, so they are language-independent."""
    headline, article_root, densest = _find_landmarks(nodes)
    headline_path = set(path_to_root(nodes, headline))
    densest_path = set(path_to_root(nodes, densest))
    main = next((index for index, node in enumerate(nodes) if node.tag == "main"), -1)
    # A class such as "has-sidebar" on an element wrapping the whole article does not describe its contents.
    wrappers = (headline_path & densest_path) | set(path_to_root(nodes, main))
    page_chars = max(1, nodes[0].chars - nodes[0].link_chars)
    features, contexts = [], []
    for index, node in enumerate(nodes):
        path_cues, nearest_cue, in_article, depth_below_densest = (
            contexts[node.parent] if index else (frozenset(), "", False, -1)
        )
        cues = (
            node.cues & {"article", "content"}
            if index in wrappers or node.tag == "body"
            else node.cues
        )
        if "comments" in path_cues:
            cues -= {"article", "content"}
        in_article |= index == article_root
        depth_below_densest = (
            0
            if index == densest
            else depth_below_densest
            + (0 <= depth_below_densest < 3 and node.tag != TEXT)
        )
        path_cues |= cues
        nearest_cue = min(cues - {"article", "content"} or cues, default=nearest_cue)
        contexts.append((path_cues, nearest_cue, in_article, depth_below_densest))
        node_type = "text" if node.tag == TEXT else "element"
        link_density_bucket = -(-3 * node.link_chars // max(node.chars, 1))
        has_content_cue = "article" in path_cues or "content" in path_cues
        names = [
            f"{node_type} {nodes[node.parent].tag if node.tag == TEXT else node.tag}",
            f"{node_type} size {min(node.chars.bit_length(), 10) // 2}",
            f"{node_type} links {link_density_bucket} marked {has_content_cue}",
            f"nearest {nearest_cue} story {in_article}",
            f"below densest {depth_below_densest} marked {has_content_cue}",
            f"headline {'none' if headline < 0 else 'inside' if index in headline_path else index > headline}",
            *(f"under {cue}" for cue in sorted(path_cues)),
            *(f"is {cue}" for cue in sorted(cues)),
        ]
        if node.tag != TEXT:
            names.append(
                f"share {4 * (node.chars - node.link_chars) // page_chars} {index in densest_path}"
            )
        features.append(names)
    return features
