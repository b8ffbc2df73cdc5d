"""DuckDB reference queries that the tests use to verify reports with exactly specified results."""

from bandwright.llm.queries import URL_RULES


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_WORDS = rf"""regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""
_PHRASES = "unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (SELECT item_id, {_PHRASES} FROM items WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
stretches AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS first, {_PHRASES}
    FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS word FROM stretches JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
