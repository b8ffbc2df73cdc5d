"""Parse possibly malformed HTML into text blocks and a wrapper expression that matches the page."""

import re
from html import unescape

import xxhash

from bandwright.llm.wrappers import TEXT_TAG, Term, fold

ARTICLE = "article"
HEADER = "header"
FURNITURE = "furniture"

# HTML element categories. Any other element is treated as block-level.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_SKIPPED_TAGS_PATTERN = "audio|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"
_GENERIC_TAGS = frozenset("div section table tbody td tr".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id and role keywords that commonly mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTES_RE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)

# Deeper elements still end a block, but their text is attributed to their ancestor at this depth.
_MAX_DEPTH = 80


class Page:
    """A parsed page: its element tree and text `blocks`, with entities decoded and whitespace collapsed."""

    def __init__(self, html: str) -> None:
        self.blocks: list[str] = []
        self._n_linked: list[int] = []
        self._headlines: list[str] = []
        self._root = ("", "", [])
        self._open = [self._root]
        self._run = []
        self._run_linked = 0
        self._in_link = False
        self._muted_by = None

        parts = _TOKEN_RE.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), attributes, is_end=bool(slash))
            if text and not self._muted_by:
                self._add_text(text)
        self._end_block()

    def expression(self, with_blocks: bool) -> Term:
        """Build the wrapper expression for this page, omitting elements without text."""
        # Pages with the same headlines and the same longest block are treated as duplicates of one article.
        article_key = "\n".join(
            [*self._headlines, max(self.blocks, key=len, default="")]
        )
        article_hash = xxhash.xxh32_intdigest(article_key.encode())

        def build_text_term(block_id: int) -> Term:
            text = self.blocks[block_id]
            block_ids = (block_id,) if with_blocks else ()
            text_hash = xxhash.xxh32_intdigest(text.encode())
            return Term(
                TEXT_TAG,
                TEXT_TAG,
                "",
                (),
                len(text),
                self._n_linked[block_id],
                text_hash,
                article_hash,
                block_ids,
            )

        def build_element_term(tag: str, attributes: str, nodes: list) -> Term:
            terms = (
                (
                    build_text_term(node)
                    if isinstance(node, int)
                    else build_element_term(*node)
                )
                for node in nodes
            )
            children = fold([term for term in terms if term.n_chars])
            name, role = _name_and_role(tag, attributes)
            if children and not name and tag in _GENERIC_TAGS:
                # Distinguish unnamed containers by their first child.
                name = f"[{'a' if 2 * children[0].n_linked > children[0].n_chars else children[0].key[:40]}]"
            key = " ".join(filter(None, (tag[:40], name, role)))
            return Term(
                key, tag[:40], role, children, sum(child.n_chars for child in children)
            )

        return build_element_term(*self._root)

    def _add_text(self, text: str) -> None:
        self._run.append(text := _decode_entities(text))
        if self._in_link:
            self._run_linked += len(text.strip())

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._in_link = not is_end and "href" in attributes.lower()
            elif self._muted_by:
                self._muted_by = (
                    None if is_end and tag == self._muted_by else self._muted_by
                )
            elif not is_end and _name_and_role(tag, attributes)[1] == FURNITURE:
                self._muted_by = tag
        elif tag not in _VOID_TAGS:
            self._end_block()
            if is_end:
                depths = (
                    depth
                    for depth in range(len(self._open) - 1, 0, -1)
                    if self._open[depth][0] == tag
                )
                del self._open[next(depths, len(self._open)) :]
            elif tag not in _BREAK_TAGS:
                while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                    self._open.pop()
                if len(self._open) < _MAX_DEPTH:
                    self._open[-1][2].append(element := (tag, attributes, []))
                    self._open.append(element)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self._open[-1][2].append(len(self.blocks))
            self.blocks.append(text)
            self._n_linked.append(self._run_linked)
            self._in_link = False
            if self._open[-1][0] == "h1":
                self._headlines.append(text)
        self._run, self._run_linked, self._muted_by = [], 0, None


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
    return unescape(
        re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        if "&#" in text
        else text
    )


def _name_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's first class, id, role or itemprop token (without digits) and its inferred content role."""
    names = " ".join(_NAME_ATTRIBUTES_RE.findall(attributes)) if attributes else ""
    words = {word.lower() for word in _NAME_WORD_RE.findall(names)} if names else set()
    has_boilerplate_word = not words.isdisjoint(
        {"comment", "ad"} if tag in ("article", "main") else _BOILERPLATE_WORDS
    )
    if (
        has_boilerplate_word
        or tag in _BOILERPLATE_TAGS
        or attributes
        and _HIDDEN_RE.search(attributes)
    ):
        role = FURNITURE
    elif tag == "header" or "header" in words:
        role = HEADER
    else:
        role = ARTICLE if tag == "article" or "articleBody" in names else ""
    return "-".join(_NAME_WORD_RE.findall(names.split()[0]))[:40] if names else "", role
