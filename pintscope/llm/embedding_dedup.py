"""Near-duplicate embeddings with spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.common import map_batches, staged
from pintscope.llm.components import connected_components
from pintscope.llm.vectors import matrix, runs, usable, usual_length
from pintscope.session import ship_package


class CapFilters:
    """Filter directions in structured random codes.

    Each of ``codes`` random rotations cuts a vector into two halves with ``size`` random directions each;
    every sum of a direction of the first half and one of the second is a filter. A vector passes those
    whose inner product with it reaches ``level``, in units of a random filter's deviation. They are listed
    from the two halves' products in falling order, without a product with each filter.
    """

    def __init__(self, length: int, codes: int = 96, size: int = 4, level: float = 2.2, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.cut, self.size, self.level = max(1, length // 2), size, level
        self.parts = []
        for _ in range(codes):
            turn = np.linalg.qr(rng.normal(size=(length, length)))[0]
            halves = turn[:, : self.cut], turn[:, self.cut :]
            self.parts.append([half @ rng.normal(size=(half.shape[1], size)) for half in halves])

    @classmethod
    def for_rows(cls, length: int, count: int, cosine: float, held: int = 256, shared: float = 9.0, codes: int = 96) -> CapFilters:
        """Filters for ``count`` vectors: each holds about ``held`` of them, and pairs at ``cosine`` share about ``shared``.

        More vectors mean a higher level and more filters, not fuller ones, so the comparisons of one vector
        don't grow with the table.
        """
        normal = NormalDist()
        chance = min(0.0139, held / max(count, 1))
        level = normal.inv_cdf(1 - chance)
        # Where one of a pair passes, the other one lies around this, with this deviation.
        middle, spread = cosine * normal.pdf(level) / chance, max(0.01, (1 - cosine**2) ** 0.5)
        both = 1 - normal.cdf((level - middle) / spread)
        return cls(length, codes, math.ceil((shared / both / chance / codes) ** 0.5), level)

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """The filters that each vector passes, in order; one that passes none takes the first code's best."""
        rows, filters = [], []
        for code, (left, right) in enumerate(self.parts):
            first, second = units @ left, units @ right
            order = np.argsort(-second, axis=1)
            falling = np.take_along_axis(second, order, 1)
            open_ = np.arange(len(units))
            for rank in range(self.size):  # the best partner of each direction, then the next, while any passes
                hit, at = np.nonzero(first[open_] + falling[open_, rank, None] >= self.level)
                rows.append(open_[hit])
                filters.append((code * self.size + at) * self.size + order[open_[hit], rank])
                open_ = np.unique(open_[hit])
            if not code:
                best = first.argmax(1) * self.size + order[:, 0]
        row, found = np.concatenate(rows), np.concatenate(filters)
        none = np.setdiff1d(np.arange(len(units)), row)
        row, found = np.append(row, none), np.append(found, best[none])
        order = np.lexsort((found, row))
        return np.split(found[order], np.cumsum(np.bincount(row, minlength=len(units)))[:-1])


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` rows reaches over the links ``a`` to ``b``."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        moved = root.copy()
        np.minimum.at(moved, a, low)
        np.minimum.at(moved, b, low)
        moved = moved[moved]
        if np.array_equal(moved, root):
            return root
        root = moved


def link_embeddings(embeddings: DataFrame, cosine: float = 0.9, block: int = 2048, filters: CapFilters | None = None) -> DataFrame:
    """One row per row of ``embeddings`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows found with a cosine of ``cosine`` or more, in double precision;
    ``component_id`` is the smallest ``vec_id`` that can be reached over such links; the row that has it is
    ``kept``. Vectors that are NULL or zero, that hold NULL or non-finite components, or whose length isn't
    the usual one link with nothing. Rows without ``vec_id`` take part in counts only.

    Equal vectors are compared once, with their number. Each different vector goes to the filters it
    passes; a filter with more than ``block`` of them is cut into blocks, and each pair of blocks is a cell
    of its own. A pair that shares several filters counts in the first one only. Cells give back one count
    per row and as many links as connect them, never all their pairs.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("usable", usable(F.col("embedding")))
    length = usual_length(rows.where("usable"), "embedding")
    rows = rows.withColumn("usable", F.col("usable") & (F.size("embedding") == length))
    good = rows.where("usable").withColumn("node", F.xxhash64("embedding"))
    distinct = staged(good.groupBy("node", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    caps = filters or CapFilters.for_rows(max(2, length), distinct.count(), cosine)

    def listed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = caps.passed(matrix(batch.column("embedding"), length))
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), lists], ["node", "copies", "embedding", "filters"])

    kind = "node bigint, copies bigint, embedding array<double>, filters array<int>"
    passing = staged(map_batches(distinct.select("node", "copies", "embedding"), listed, kind), "vector-filters")
    dealt = passing.select("*", F.explode("filters").alias("filter"))
    blocks = passing.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(F.lit(5), "node"), F.col("blocks")).cast("int")
    cells = dealt.join(blocks, "filter").withColumn("own", own)
    cells = cells.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cell = F.concat_ws("-", "filter", F.least("own", "other"), F.greatest("own", "other"))
    cells = cells.select(cell.alias("cell"), "filter", "own", "node", "copies", "embedding", "filters")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "cell"):
            units, side = matrix(run.column("embedding").chunk(0), length), np.asarray(run.column("own"))
            copies, nodes, filter_ = np.asarray(run.column("copies")), np.asarray(run.column("node")), run.column("filter")[0].as_py()
            lists = run.column("filters").to_pylist()
            shared = np.full((len(lists), max(map(len, lists))), -1)
            for i, found in enumerate(lists):
                shared[i, : len(found)] = found
            low, high = side == side.min(), side == side.max()
            mixed, near = side.min() != side.max(), []
            for at in range(0, len(units), 512):
                hits = units[at : at + 512] @ units.T >= cosine
                hits &= (low[at : at + 512, None] & high) if mixed else np.arange(len(units)) > np.arange(at, min(at + 512, len(units)))[:, None]
                near.append(np.argwhere(hits) + [at, 0])
            a, b = np.concatenate(near).T
            if not mixed and run.column("cell")[0].as_py() != f"{filter_}-{side[0]}-{side[0]}":
                continue  # rows of one block in a cell for two
            first = np.ones(len(a), bool)
            for at in range(0, len(a), 4096):
                one, two = shared[a[at : at + 4096]], shared[b[at : at + 4096]]
                earlier = (one[:, :, None] == two[:, None, :]) & (one[:, :, None] >= 0) & (one[:, :, None] < filter_)
                first[at : at + 4096] = ~earlier.any(axis=(1, 2))
            a, b = a[first], b[first]
            links = np.bincount(a, copies[b], len(units)) + np.bincount(b, copies[a], len(units))
            root, hit = _roots(len(units), a, b), links > 0
            columns = [pa.array(nodes[hit]), pa.array(nodes[root[hit]]), pa.array(links[hit].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "other", "links"])

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    found = staged(sorted_cells.mapInArrow(linked, "node bigint, other bigint, links bigint"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    groups = roots.join(distinct.select("node", "first_id"), "node")
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    groups = groups.join(smallest, "component").select("node", "smallest_id")
    known = distinct.select("node", "first_id", "copies").join(counts, "node", "left").join(groups, "node", "left")
    known = known.select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    linked_rows = good.select("vec_id", "node").join(known, "node").select("vec_id", "n_links", "component_id")
    single = rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked_rows.unionByName(single).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
