"""Union-free regular expressions over a page's tags and texts, and the pairwise alignment that merges them."""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

TEXT_TAG = "#text"

# These tags alternate freely in prose, so two occurrences are enough to infer a repeated group.
PROSE_TAGS = frozenset(
    {TEXT_TAG, *"p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure".split()}
)

# Terms on at least this fraction of pages are common. Their number is at most four times the mean terms per page.
_COMMON_SHARE = 0.25


class Term(NamedTuple):
    """An element with the expression for its contents, or a text slot. Terms align only if their `key` is equal."""

    key: str
    tag: str
    role: str = ""
    children: Sequence["Term"] = ()
    # Number of characters under this term across all pages, and how many of them are inside links.
    n_chars: int = 0
    n_linked: int = 0
    # Hashes of a slot's text and of its page's main content. Each becomes None once the occurrences disagree on it.
    text_hash: int | None = None
    story_hash: int | None = None
    # Indices of the current page's text blocks in this slot.
    blocks: Sequence[int] = ()
    n_seen: int = 1
    optional: bool = False
    repeated: bool = False
    # Whether the term belongs to the same repeated group as the previous term.
    tied: bool = False


def align(a: Term, b: Term) -> Term:
    """Merge `a` and `b` into a term that matches everything either one matches. Differing texts become a slot."""
    return Term(
        a.key,
        a.tag,
        a.role,
        _align_sequences(a.children, b.children) if a.children or b.children else (),
        a.n_chars + b.n_chars,
        a.n_linked + b.n_linked,
        a.text_hash if a.text_hash == b.text_hash else None,
        a.story_hash if a.story_hash == b.story_hash else None,
        (*a.blocks, *b.blocks),
        a.n_seen + b.n_seen,
        a.optional or b.optional,
        a.repeated or b.repeated,
        a.tied or b.tied,
    )


def _align_sequences(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    """Align on the longest common runs. A mismatch becomes optional, or part of a repeated group if its key recurs."""
    if [(term.key, term.tied) for term in left] == [
        (term.key, term.tied) for term in right
    ]:
        return list(map(align, left, right))
    terms = []
    matcher = SequenceMatcher(
        None, [term.key for term in left], [term.key for term in right], autojunk=False
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_terms = left[left_start:left_end]
        right_terms = right[right_start:right_end]
        if opcode == "equal":
            terms += map(align, left_terms, right_terms)
            continue
        for unmatched, lookahead in (
            (left_terms, right[right_start : right_start + 1]),
            (right_terms, left[left_end : left_end + 1]),
        ):
            splits_group = any(term.tied for term in lookahead)
            terms += [
                term._replace(optional=True, tied=term.tied or splits_group)
                for term in unmatched
            ]
    return fold(terms)


def fold(terms: list[Term]) -> list[Term]:
    """Collapse ``a a`` into ``a+``, and a span with a recurring key, such as ``a b a c a``, into ``(a? b? c?)+``."""
    if len({term.key for term in terms}) == len(terms):
        return terms
    runs = [
        _merge_repeated(list(run)) for _, run in groupby(terms, lambda term: term.key)
    ]
    counts = Counter(term.key for term in runs)
    last_index = {term.key: i for i, term in enumerate(runs)}
    groups, group_end = [], -1
    for i, term in enumerate(runs):
        if i > group_end and not (term.tied and groups):
            groups.append({})
        groups[-1].setdefault(term.key, []).append(term)
        if counts[term.key] > 2 or term.tag in PROSE_TAGS:
            group_end = max(group_end, last_index[term.key])
    return [
        _merge_repeated(repeats)._replace(tied=i > 0)
        for group in groups
        for i, repeats in enumerate(group.values())
    ]


def _merge_repeated(terms: list[Term]) -> Term:
    mid = len(terms) // 2
    return (
        align(_merge_repeated(terms[:mid]), _merge_repeated(terms[mid:]))._replace(
            repeated=True
        )
        if mid
        else terms[0]
    )


def walk(term: Term) -> Iterator[Term]:
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.children


def without_rare_terms(root: Term, max_terms: int) -> Term:
    """Prune `root`, keeping all common terms and filling any remaining capacity up to `max_terms` with rare ones.

    A term's frequency is capped at its parent's. Ties are broken by pruning the deepest terms first, then the last in
    document order, so the ancestors of a retained term are always retained.
    """
    ranked = [(-root.n_seen, 0, (), root)]
    for rank, depth, path, term in ranked:
        ranked += [
            (max(rank, -child.n_seen), depth + 1, (*path, i), child)
            for i, child in enumerate(term.children)
        ]
    if len(ranked) <= max_terms + 1:
        return root
    n_common = sum(-rank >= _COMMON_SHARE * root.n_seen for rank, *_ in ranked)
    retained_paths = {
        path for _, _, path, _ in sorted(ranked)[: max(max_terms + 1, n_common)]
    }

    def prune(term: Term, path: tuple[int, ...]) -> Term:
        children = [
            prune(child, (*path, i))
            for i, child in enumerate(term.children)
            if (*path, i) in retained_paths
        ]
        return term._replace(children=children)

    return prune(root, ())


def expression(term: Term) -> str:
    """Format the contents of `term` in regular expression notation, such as ``<h1>#text</h1>(<p>#text</p>)+``."""
    groups: list[list[Term]] = []
    for child in term.children:
        if not (child.tied and groups):
            groups.append([])
        groups[-1].append(child)
    return "".join(
        (
            f"({''.join(_format_with_quantifier(child, True) for child in group)})+"
            if group[1:]
            else _format_with_quantifier(group[0], False)
        )
        for group in groups
    )


def _format_with_quantifier(term: Term, in_group: bool) -> str:
    body = (
        TEXT_TAG
        if term.key == TEXT_TAG
        else f"<{term.key}>{expression(term)}</{term.tag}>"
    )
    quantifier = (
        ("*" if term.repeated else "?")
        if term.optional or in_group
        else "+" * term.repeated
    )
    return f"({body}){quantifier}" if quantifier else body


def to_json(term: Term) -> str:
    return json.dumps(term, separators=(",", ":"))


def from_json(text: str) -> Term:
    def build_term(key: str, tag: str, role: str, children: list, *rest) -> Term:
        return Term(key, tag, role, [build_term(*child) for child in children], *rest)

    return build_term(*json.loads(text))
