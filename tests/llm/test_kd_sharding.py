"""Test that k-d tree partitioning on metadata gives balanced shards with contiguous slots."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from groundstop.llm.kd_sharding import assign_kd_shards
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_DOCS, to_multiset, create_df

DOCS_WITH_METADATA_SCHEMA = pa.schema(
    [*DOCS_SCHEMA, ("source", pa.string()), ("x", pa.float64()), ("y", pa.int32())]
)


def group_by(key_col, value_col, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


def test_shard_sizes_are_balanced_despite_source_and_text_skew(spark):
    rng = random.Random(0)
    x_values = [None, math.nan, math.inf, -1e308, 1e308, 0.5]
    texts = [
        f"{i % 1400} " * (i % 1400 % 30 + 1) if i % 3 else "hot " * 20
        for i in range(3000)
    ]
    docs = [
        (
            doc_id,
            text,
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice(x_values),
            None,
        )
        for doc_id, text in [*enumerate(texts), *EDGE_CASE_DOCS]
    ]
    rows = assign_kd_shards(
        create_df(spark, docs, DOCS_WITH_METADATA_SCHEMA),
        ["source", "x", "y"],
        shards=7,
    ).collect()
    encoded = [(doc_id, text and text.encode()) for doc_id, text, *_ in docs]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (
            doc_id,
            len(data or b"") + 16,
            None if data is None else zlib.crc32(data or b""),
        )
        for doc_id, data in encoded
    )
    shard_sizes = {
        shard: sum(row_sizes)
        for shard, row_sizes in group_by("shard", "size", rows).items()
    }
    assert sorted(shard_sizes) == list(range(7)) and max(
        shard_sizes.values()
    ) < 1.03 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by("shard", "slot", rows).values()
    )
    multi_shard_crcs = [
        crc
        for crc, shards in group_by("text_crc32", "shard", rows).items()
        if len(set(shards)) > 1
    ]
    assert multi_shard_crcs == [zlib.crc32(b"hot " * 20)]


def test_uniform_grid_is_split_into_quadrants(spark):
    docs = [
        (x * 20 + y, f"{x:02}{y:02}", "a", x * 1000.0, y)
        for x in range(20)
        for y in range(20)
    ]
    sharded_df = assign_kd_shards(
        create_df(spark, docs, DOCS_WITH_METADATA_SCHEMA),
        ["source", "x", "y"],
        target_bytes=2000,
    )
    assignments = sharded_df.select("shard", "doc_id").collect()
    quadrant_counts = Counter(
        (shard, doc_id // 200, doc_id % 20 // 10) for shard, doc_id in assignments
    )
    assert sorted(quadrant_counts.values()) == [100] * 4


@pytest.mark.parametrize("texts", [[], ["long " * 400_000, "short"]])
def test_handles_fewer_rows_than_shards(spark, texts):
    docs_df = create_df(spark, list(enumerate(texts)))
    rows = assign_kd_shards(docs_df, ["doc_id"], shards=4).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert all(0 <= row.shard < 4 for row in rows)


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_rejects_invalid_shard_sizing_options(spark, sizes):
    with pytest.raises(ValueError, match="either"):
        assign_kd_shards(create_df(spark, []), ["doc_id"], **sizes)
