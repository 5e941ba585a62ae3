"""Synthetic test corpora and brute-force reference implementations."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row_hash",
    "size",
    "node",
    "to",
    "spans",
    "count",
    "shard",
    "slot",
    "score",
    "part",
)

EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Été là 数据 🙂 a\x00b"),
    (None, "a text that has no id at all"),
    (9007, "the same row is here twice over"),
    (9007, "the same row is here twice over"),
    (9008, "one id with a first text"),
    (9008, "and that id with quite another"),
    (-3, "x" * 300),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from rows, adding columns that collide with the operators' own."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def random_words(seed, count, vocabulary=5000):
    """Return a list of ``count`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words, seed, num_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(
            rng.random(), rng.randrange(3)
        )
    return words


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def shingle_set(words, width):
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def brute_force_clusters(docs, width, threshold):
    """Yield each document's id, shingle count, smallest id in its cluster and degree."""
    shingle_sets = [shingle_set(words_of(text), width) for _, text in docs]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(threshold))
    ]
    for node, component in enumerate(find_connected_components(len(docs), edges)):
        ids = [docs[member][0] for member in component if docs[member][0] is not None]
        yield docs[node][0], len(shingle_sets[node]), min(ids, default=None), sum(
            node in edge for edge in edges
        )


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
