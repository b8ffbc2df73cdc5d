"""Extract the main text of web pages using per-host wrapper induction (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a union-free regular expression that matches all pages of a host. It is built by incrementally aligning
their token streams: mismatched tags become optional or repeated groups, and mismatched texts become data slots.
Constant text is treated as the host's template, and the article is the region with the most variable, non-link text.

Pages are aligned within their input partitions, so only expressions are shuffled. Each host's expressions are merged
by tree aggregation, which spreads large hosts across tasks.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwright.llm.markup import ARTICLE, FURNITURE, HEADER, Page
from bandwright.llm.wrappers import (
    PROSE_TAGS,
    TEXT_TAG,
    Term,
    align,
    expression,
    from_json,
    to_json,
    walk,
    without_rare_terms,
)
from bandwright.operators.lookups import lookup_join

# Maximum number of partial wrappers per host after each merge round.
_MERGE_WIDTHS = (4096, 64, 1)
_PARTS_SCHEMA = "host string, part long, wrapper string"

# A slot is classified as a menu if at least this fraction of its text is link text.
_MENU_SHARE = 0.7

# An element with at least this fraction of its parent's content is assumed to contain the article.
_DOMINANT_SHARE = 0.6


def infer_wrappers(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    max_terms: int = 1000,
) -> DataFrame:
    """Infer a JSON `wrapper` for each `host` from all its pages. Pages without a host are grouped under the empty host.

    Page structures are merged in hash order, so the result is independent of partitioning. When a wrapper exceeds
    `max_terms`, its rarest terms are pruned, except those found on at least a quarter of the pages merged so far.
    During extraction, any terms missing from the wrapper are taken from the page itself.
    """
    html_df = pages.select(_extract_host(url_col), F.col(html_col).cast("binary"))
    parts_df = html_df.mapInArrow(_align_equal_shapes, _PARTS_SCHEMA)
    for width in _MERGE_WIDTHS:
        partitioned_df = parts_df.withColumn(
            "target", F.col("part") % width
        ).repartition("host", "target")
        sorted_df = partitioned_df.sortWithinPartitions("host", "target", "part")
        parts_df = sorted_df.mapInArrow(
            partial(_merge_parts, max_terms=max_terms), _PARTS_SCHEMA
        )
    return parts_df.drop("part")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a `text` column containing each page's article blocks in document order, one per line.

    `wrappers` is the output of `infer_wrappers` and is inferred from `pages` by default. If a host has no wrapper, the
    page's own expression is used. Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are excluded. Null or empty pages yield an empty string, and truncated pages yield the available text.
    Duplicate pages do not cause their article to be classified as template text.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_col, html_col)

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        texts = []
        parse_wrapper = lru_cache(256)(from_json)
        for html, wrapper in zip(htmls, wrapper_jsons):
            page = _read(html)
            page_expr = page.expression(with_blocks=True)
            aligned = (
                align(parse_wrapper(wrapper.as_py()), page_expr)
                if wrapper.is_valid
                else page_expr
            )
            texts.append(
                "\n".join(
                    page.blocks[block] for block in _find_article_blocks(aligned, page)
                )
            )
        return pa.array(texts, pa.string())

    joined_df = lookup_join(
        pages.select(_extract_host(url_col), F.struct("*").alias("row")),
        wrappers,
        "host",
    )
    text = extract_text(F.col("row").getField(html_col).cast("binary"), "wrapper")
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _extract_host(url_col: str) -> Column:
    return F.lower(
        F.regexp_extract(F.ifnull(url_col, F.lit("")), "://([^/?#]*)", 1)
    ).alias("host")


def _read(html: pa.Scalar) -> Page:
    return Page((html.as_py() or b"").decode(errors="replace"))


def _align_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers: dict[tuple[str, int], Term] = {}
        for host, html in zip(batch[0].to_pylist(), batch[1]):
            page_expr = _read(html).expression(with_blocks=False)
            shape_key = (
                host,
                xxhash.xxh64_intdigest(expression(page_expr).encode()) >> 1,
            )
            wrappers[shape_key] = (
                align(wrappers[shape_key], page_expr)
                if shape_key in wrappers
                else page_expr
            )
        yield from _as_batches(wrappers.items())


def _merge_parts(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> Iterator[pa.RecordBatch]:
    def merge_group(rows: Iterable[dict]) -> Term:
        # Rows with the same `part` are one page structure from different batches, so their merge order is irrelevant.
        rows_by_part = groupby(rows, lambda row: row["part"])
        parts = (
            reduce(align, (from_json(row["wrapper"]) for row in part_rows))
            for _, part_rows in rows_by_part
        )
        prune = partial(without_rare_terms, max_terms=max_terms)
        return reduce(
            lambda wrapper, part: prune(align(wrapper, part)), map(prune, parts)
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    return _as_batches(
        (key, merge_group(group))
        for key, group in groupby(rows, lambda row: (row["host"], row["target"]))
    )


def _as_batches(
    wrappers: Iterable[tuple[tuple[str, int], Term]],
) -> Iterator[pa.RecordBatch]:
    for rows in batched(((*key, to_json(wrapper)) for key, wrapper in wrappers), 256):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], ["host", "part", "wrapper"]
        )


def _find_article_blocks(root: Term, page: Page) -> list[int]:
    """Return the page's block indices in the host's article region, falling back to the page's own content region."""
    content = _strip_boilerplate(root, root, page, in_article=False)
    return _find_region_blocks(content) or _find_region_blocks(_prune_to_page(content))


def _prune_to_page(term: Term) -> Term:
    """Prune `term` to the slots populated by the current page."""
    populated = [
        child
        for child in map(_prune_to_page, term.children)
        if child.blocks or child.children
    ]
    return term._replace(children=populated)


def _find_region_blocks(content: Term) -> list[int]:
    """Return the main content element's block indices, adding titles found along the way if it has none."""
    region, titles = content, []
    while region.children and region.role != ARTICLE:
        scores = [_content_score(child) for child in region.children]
        best = region.children[scores.index(max(scores))]
        is_fragment = (
            best.tag in PROSE_TAGS
            or best.repeated
            or best.tied
            or max(scores) < _DOMINANT_SHARE * sum(scores)
        )
        has_sibling_title = any(
            child.tag == "h1" for child in region.children
        ) and not _has_title(best)
        if (is_fragment or has_sibling_title) and not _has_article(best):
            break
        titles += [
            term
            for child in region.children
            for term in walk(child)
            if term.tag == "h1"
        ]
        region = best
    parts = [region] if _has_title(region) else [region, *titles]
    return sorted(
        {block for part in parts for term in walk(part) for block in term.blocks}
    )


def _strip_boilerplate(term: Term, root: Term, page: Page, in_article: bool) -> Term:
    """Return `term` with boilerplate elements, menus and template text removed."""
    retained = []
    for child in term.children:
        if child.key == TEXT_TAG:
            is_template = (
                child.text_hash is not None
                and child.story_hash is None
                and 2 * child.n_seen > root.n_seen
            )
            is_menu = child.n_linked >= _MENU_SHARE * child.n_chars
            if in_article and term.tag == "h1" or not (is_template or is_menu):
                retained.append(child)
        elif not _is_boilerplate(child, root, page, in_article):
            retained.append(
                _strip_boilerplate(
                    child,
                    root,
                    page,
                    in_article or child.role == ARTICLE or child.tag == "main",
                )
            )
    return term._replace(
        children=[child for child in retained if child.n_chars],
        n_chars=sum(t.n_chars for t in retained),
    )


def _is_boilerplate(term: Term, root: Term, page: Page, in_article: bool) -> bool:
    if term.role != FURNITURE and (term.role != HEADER or in_article):
        return False
    # The role can be a false positive, e.g. a form wrapping the whole page or a layout named "with-sidebar".
    if not any(node.tag in ("main", "h1") for node in walk(term)):
        return True
    # Check both sizes: host-level counts miss rare containers, and page-level counts miss those with very short articles.
    n_chars_on_page = sum(
        len(page.blocks[block]) for node in walk(term) for block in node.blocks
    )
    return not (
        2 * n_chars_on_page > sum(map(len, page.blocks))
        or 2 * term.n_chars > root.n_chars
    )


def _content_score(term: Term) -> float:
    """Score content by length, boosting marked articles and penalizing repeated records such as replies or teasers."""
    score = sum(map(_content_score, term.children)) if term.children else term.n_chars
    if term.role == ARTICLE or any(child.tag == "h1" for child in term.children):
        return 8 * score
    return score / 4 if term.repeated and term.tag not in PROSE_TAGS else score


def _has_title(term: Term) -> bool:
    return any(node.tag == "h1" for node in walk(term))


def _has_article(term: Term) -> bool:
    return any(node.role == ARTICLE for node in walk(term))
