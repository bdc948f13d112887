"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.common import WORD, packed, staged, text_hash

FINE = 1 << 20


def source_targets(sizes: Sequence[int], weights: Sequence[float], cap: float = 3.0) -> list[float]:
    """The words each source gives: shares of the total by weight, at most ``cap`` times its own size.

    What a capped source leaves goes to the others by weight, until none is above its cap.
    """
    target = [0.0] * len(sizes)
    rest, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / total > cap * sizes[i]]
        if not full:
            for i in open_:
                target[i] = rest * weights[i] / total
            break
        for i in full:
            target[i] = cap * sizes[i]
        open_ -= set(full)
        rest -= sum(target[i] for i in full)
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Deals ``quotas`` blocks per source out to ``shards`` output shards of equal size.

    Each node of the tree gives its left half of the shards a multivariate-hypergeometric draw without
    replacement and its right half the rest, so that the shards' quotas sum to the sources' exactly.
    """
    if shards == 1:
        return [quotas]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return split_quotas(drawn, left, rng) + split_quotas(quotas - drawn, shards - left, rng)


def _plan(blocks: pd.DataFrame, targets: list[float], sizes: list[int], shards: int, seed: int) -> pd.DataFrame:
    """The output shards of every block: one for each time that the mix takes it."""
    rng = np.random.default_rng(seed)
    draws: list[list[int]] = []
    for rank, (target, size) in enumerate(zip(targets, sizes)):
        own = blocks[blocks["source_rank"] == rank].sort_values("block")
        ids, words = own["block"].tolist(), own["words"].tolist()
        whole = int(target // size) if size else 0
        order = [list(rng.permutation(len(ids))) for _ in range(whole + 1)]
        rest, part = target - whole * size, []
        for at in order[-1]:
            if 0 < words[at] <= rest:
                part.append(at)
                rest -= words[at]
        draws.append([ids[at] for turn in order[:-1] for at in turn] + [ids[at] for at in part])
    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng) if draws else []
    taken, at = {}, [0] * len(draws)
    for shard, quota in enumerate(quotas):
        for rank, count in enumerate(quota.tolist()):
            for block in draws[rank][at[rank] : at[rank] + count]:
                taken.setdefault((rank, block), []).append(shard)
            at[rank] += count
    rows = [(rank, block, shards_) for (rank, block), shards_ in taken.items()]
    return pd.DataFrame(rows, columns=["source_rank", "block", "shards"])


def allocate(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    cap: int = 3,
    shards: int = 64,
    blocks: int = 4096,
    blocks_per_source: int = 64,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, text_hash, source, size, source_size, target, shards`` for every row of ``docs``.

    ``size`` counts the words of the text (NULL: 0). Sources in code point order, NULL last, weigh
    ``weights`` in turn. ``shards`` lists the output shard of each copy that the mix takes; it is empty for
    a document that stays out. No document is taken more than ``cap`` times.

    Every source is cut by document hash into blocks: about ``blocks`` over all sources, by size, and at
    least ``blocks_per_source`` each. The driver holds one number per source and one per block, however
    many documents there are. Equal rows share a block. A rerun with the same ``seed`` gives the same mix.
    """
    spark = docs.sparkSession
    sized = staged(
        docs.select(
            F.col("doc_id"),
            text_hash(docs["text"]).alias("text_hash"),
            F.col("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [row["size"] for row in totals]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], cap)
    each = max(1, math.ceil(sum(sizes) / blocks))
    sources = pd.DataFrame(
        {
            "mix_source": pd.Series([row["source"] for row in totals], dtype="object"),
            "source_rank": pd.Series(range(len(totals)), dtype="int32"),
            "source_size": pd.Series(sizes, dtype="int64"),
            "target": pd.Series(targets, dtype="float64"),
            "source_blocks": pd.Series([max(blocks_per_source, math.ceil(size / each)) for size in sizes], dtype="int64"),
        }
    )
    known = spark.createDataFrame(sources, "mix_source string, source_rank int, source_size bigint, target double, source_blocks bigint")
    ranked = sized.join(known, sized["source"].eqNullSafe(known["mix_source"]), "left")
    fine = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(FINE))
    placed = ranked.withColumn("block", F.floor(fine * F.col("source_blocks") / FINE).cast("int")).drop("mix_source", "source_blocks")
    counted = placed.groupBy("source_rank", "block").agg(F.sum("size").alias("words")).toPandas()
    plan = spark.createDataFrame(_plan(counted, targets, sizes, shards, seed), "source_rank int, block int, shards array<int>")
    return placed.join(plan, ["source_rank", "block"], "left").select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
    )


def mix(docs: DataFrame, shards: int = 64, seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as :func:`allocate` takes it, in training order.

    The rows of an output shard lie in one partition, shuffled by hash. NULL texts have no words, so no mix
    needs them; an empty table gives an empty mix; columns keep their values whatever their names.
    """
    plan = allocate(docs, shards=shards, seed=seed, **options).where(F.size("shards") > 0)
    plan = plan.select(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash"), F.col("source").alias("mix_source"), F.col("shards").alias("mix_shards")).distinct()
    keyed = docs.select(packed(docs).alias("row"), text_hash(docs["text"]).alias("own_hash"))
    same = keyed["row.doc_id"].eqNullSafe(plan["mix_id"]) & (keyed["own_hash"] == plan["mix_hash"]) & keyed["row.source"].eqNullSafe(plan["mix_source"])
    copies = keyed.join(plan, same).select("row", "mix_id", "mix_hash", F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    order = F.xxhash64(F.lit(seed), "mix_id", "mix_hash", "mix_copy")
    return copies.repartition(shards, "mix_shard").sortWithinPartitions("mix_shard", order).select("row.*")
