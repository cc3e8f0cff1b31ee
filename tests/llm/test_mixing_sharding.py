"""Mixes don't depend on how rows are dealt over tasks; shards keep equal texts together."""

from __future__ import annotations

import random

import pytest

from adtrail.llm.mixing import mix_sources
from adtrail.llm.sharding import shard_by_size


def test_mix_of_any_partitioning(spark):
    """Made-up sources of very different sizes, with repeated rows."""
    rng = random.Random(3)
    rows = [(k, "word " * rng.randint(0, 60), "abc"[k % 13 % 3] if k % 9 else None)
            for k in range(3000)]
    rows += rows[:40] * 3
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [sorted(map(str, mix_sources(docs.repartition(n)).drop("row_key").collect()))
             for n in (1, 7, 50)]
    assert found[0] == found[1] == found[2]
    mixed = mix_sources(docs).toPandas().fillna({"source": "~"})
    for _, own in mixed.groupby("source"):
        assert own["taken"].sum() == pytest.approx(own["target"].iloc[0], abs=60)


def test_equal_texts_share_a_shard(spark):
    """Thousands of groups of four short texts, one of 6,000, and large documents (made up)."""
    rng = random.Random(7)
    texts = [f"text {k // 4}" for k in range(24_000)] + ["same"] * 6000
    texts += [f"{k} " + "long text " * rng.randint(20_000, 40_000) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = shard_by_size(docs, 8).join(docs, "doc_id").select("shard", "slot", "size", "text").toPandas()
    assert len(found) == len(texts)
    assert (found.groupby("text")["shard"].nunique() == 1).all()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 2.5 * found["size"].max()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])


def test_a_very_large_group_is_split(spark):
    """Copies that outweigh a shard go to several, which stay near equal."""
    docs = spark.createDataFrame([(k, "copy " * 50) for k in range(9000)] + [
        (9000 + k, f"{k} " * 80) for k in range(1000)], "doc_id long, text string")
    sizes = shard_by_size(docs, 4).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 4 and sizes.max() < 1.03 * sizes.min()
