"""Helpers for building small test corpora. All words are synthetic."""

import random
import re

import pyarrow as pa

from bandwright.limits import BROADCAST_BYTES

# Disable broadcast joins so that every join takes the code path for large data.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES.key: 256,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "id",
    "count",
    "score",
    "fingerprint",
    "lines",
    "removed",
    "host",
    "rule",
    "shard",
    "a.b c",
)


def words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgklmnprstéü", k=3)) + rng.choice(("a", "en", "or"))
        for _ in range(n_words)
    ]


def make_text(n_words, seed):
    return " ".join(words(n_words, seed))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def edge_case_documents():
    """Return documents with nulls, blanks, unusual characters, a very long text, a duplicate row and a duplicate ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "ÄB Cd\x00e\x1cf\N{NO-BREAK SPACE}g İ 漢字 🙂"),
        (905, "\n".join(make_text(400, seed) for seed in range(9000, 9100))),
        (906, make_text(30, 906)),
        (906, make_text(30, 906)),
        (907, make_text(30, 907)),
        (907, make_text(30, 908)),
        (None, make_text(30, 909)),
        (-(2**63), "lowest"),
    ]


def table(spark, rows, schema="doc_id long, text string", partitions=3):
    fields = dict(field.split() for field in schema.split(", "))
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], types[dtype])
        for i, (name, dtype) in enumerate(fields.items())
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CLASHING_COLUMNS))


def sorted_rows(rows):
    """Convert a DataFrame or iterable of rows to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def null_first(value):
    return (value is not None, value)


def connected_components(nodes, has_edge):
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components
