"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pintscope.llm.common import hash_sample, map_batches, staged
from pintscope.llm.vectors import matrix, segments, usable, usual_length
from pintscope.session import ship_package

REACH = 3  # slots to either side that a probe may move along each projection
VISIT = 512  # sending a query's vector to a bucket takes about as long as comparing it with this many rows


class StableTables:
    """Hash tables of ``hashes`` Gaussian projections each, cut into slots of ``width``.

    Along one projection, a neighbour at distance r lies at a normal distance with deviation r from the
    query. That gives every bucket around the query's own the probability of holding the neighbour.
    """

    def __init__(self, length: int, radius: float, tables: int = 2, hashes: int = 3, width: float = 1.2, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.radius, self.hashes, self.width = radius, hashes, width
        self.turns, self.shifts = rng.normal(size=(tables, length, hashes)), rng.uniform(0, width, (tables, hashes))

    def slots(self, units: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each vector along each projection, and how far into it the vector lies."""
        places = (units @ self.turns[table] + self.shifts[table]) / self.width
        slots = np.floor(places)
        return slots.astype(np.int64), places - slots

    @staticmethod
    def code(table: int, slots: np.ndarray) -> np.ndarray:
        """One number for each bucket. Slots of unit vectors lie well within 512 of zero."""
        return table + 64 * ((slots + 512) * 1024 ** np.arange(slots.shape[1])).sum(1)

    def probes(self, unit: np.ndarray, table: int, share: float) -> np.ndarray:
        """The buckets around ``unit``, likeliest first, until they hold a neighbour with probability ``share``."""
        slots, within = self.slots(unit[None], table)
        moves = np.arange(-REACH, REACH + 1)
        edges = (np.append(moves, REACH + 1)[None, :] - within[0][:, None]) * self.width / self.radius
        below = np.vectorize(math.erf)(edges / math.sqrt(2)) / 2
        chances, steps = np.ones(1), np.zeros((1, 0), np.int64)
        for odds in np.diff(below, axis=1):
            chances = np.outer(chances, odds).ravel()
            steps = np.column_stack([np.repeat(steps, len(moves), 0), np.tile(moves, len(steps))])
        order = np.argsort(-chances)
        count = int(np.searchsorted(np.cumsum(chances[order]), share)) + 1
        return self.code(table, slots + steps[order[:count]])

    def visited(self, asked: np.ndarray, given: np.ndarray, share: float) -> float:
        """The share of the rows ``given`` that a query visits, over all tables."""
        codes = [self.code(table, self.slots(given, table)[0]) for table in range(len(self.turns))]
        return float(np.mean([np.mean([np.isin(own, self.probes(unit, table, share)) for table, own in enumerate(codes)]) for unit in asked]))

    def effort(self, asked: np.ndarray, given: np.ndarray, share: float, count: int) -> float:
        """What a query costs, in comparisons, if ``given`` stands for ``count`` rows: those it makes and its visits."""
        tables = range(len(self.turns))
        visits = np.mean([sum(len(self.probes(unit, table, share)) for table in tables) for unit in asked])
        return float(len(tables) * count * self.visited(asked, given, share) + VISIT * visits)


def nearest_cosines(asked: np.ndarray, rows: DataFrame, k: int) -> np.ndarray:
    """The ``k`` largest cosines of each of a few unit vectors with all ``rows``, in falling order."""
    ship_package(rows.sparkSession)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(asked), k), -2.0)
        for batch in filter(len, batches):
            scores = np.hstack([best, asked @ matrix(batch.column("embedding"), asked.shape[1]).T])
            best = -np.partition(-scores, k - 1, axis=1)[:, :k]
        number, place = np.nonzero(best > -2)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(best[number, place])], ["number", "score"])

    found = rows.select("embedding").mapInArrow(highest, "number bigint, score double")
    top = F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, k)
    ranked = {r["number"]: r["top"] for r in found.groupBy("number").agg(top.alias("top")).collect()}
    return np.array([(ranked.get(i, []) + [-1.0] * k)[:k] for i in range(len(asked))])


def fitted_tables(queries: DataFrame, rows: DataFrame, length: int, k: int, share: float, some: int = 64, others: int = 2048) -> StableTables:
    """Hash tables for these vectors, fitted on about ``some`` queries, picked by hash.

    The radius is the distance within which nine in ten of these have their ``k`` nearest of all rows. Slots
    are about as wide as the radius. Of three to five hashes, those are taken with which a query costs least,
    judged by about ``others`` rows. More hashes mean fewer comparisons but many more buckets to visit, so they
    pay only in large tables. On clustered vectors a query visits a small part of the rows, on nearly random
    ones most.
    """
    picked = [hash_sample(df, n, "id").select("embedding").toArrow().column(0) for df, n in ((queries, some), (rows, others))]
    if not all(map(len, picked)):
        return StableTables(max(1, length), 1.0)
    asked, given = (matrix(column.combine_chunks(), length) for column in picked)
    # One more, because queries are rows as well.
    farthest = nearest_cosines(asked, rows, k + 1)[:, k]
    radius = max(0.05, float(np.quantile(np.sqrt(np.maximum(0, 2 - 2 * farthest)), 0.9)))
    fits = [StableTables(length, radius, hashes=hashes, width=min(1.2, 1.1 * radius)) for hashes in (3, 4, 5)]
    count = rows.count()
    return min(fits, key=lambda tables: tables.effort(asked[:16], given, share, count))


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int = 5, share: float = 0.8, block: int = 512) -> DataFrame:
    """The ``k`` rows with the largest cosine found for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``. A row with the query's own ``vec_id`` is no candidate;
    ties go to the smaller ``vec_id``; repeated rows count once. Vectors that are NULL or zero, hold NULL or
    non-finite components or haven't the usual length take no part, nor do rows without ``vec_id``.

    In each table a query visits buckets until they hold a neighbour at the usual distance with probability
    ``share``. Buckets are cut into blocks of about ``block`` rows, and each block gives back its best ``k``
    for each visitor. Where more than four times ``block`` queries visit a bucket, they go to copies of its
    blocks, so no task grows with the number of queries. A query that finds fewer than ``k`` visits all blocks of the first table; with a
    ``share`` of 1 all queries do, so the result is exact.
    """
    spark = rows.sparkSession
    ship_package(spark)

    def cleaned(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return df.where(F.col("id").isNotNull() & usable(F.col("embedding")))

    given = cleaned(rows)
    length = usual_length(given, "embedding")
    given = given.where(F.size("embedding") == length)
    asked = staged(cleaned(queries).where(F.size("embedding") == length), "queries")
    hashing = fitted_tables(asked, given, length, k, share)
    count = len(hashing.turns)

    def placed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        units = matrix(batch.column("embedding"), length)
        for table in range(count):
            codes = hashing.code(table, hashing.slots(units, table)[0])
            yield pa.RecordBatch.from_arrays([pa.array(codes), *batch.columns], ["bucket", "id", "embedding"])

    def visiting(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        units = matrix(batch.column("embedding"), length)
        for row, unit in enumerate(units):
            codes = np.concatenate([hashing.probes(unit, table, share) for table in range(count)])
            again = batch.take(pa.array(np.full(len(codes), row)))
            yield pa.RecordBatch.from_arrays([pa.array(codes), *again.columns], ["bucket", "id", "embedding"])

    def called(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for unit in matrix(batch.column("embedding"), length):
            for table in range(count):
                yield pa.RecordBatch.from_arrays([pa.array(hashing.probes(unit, table, share))], ["bucket"])

    kind = "bucket bigint, id bigint, embedding array<double>"
    stored = staged(map_batches(given, placed, kind), "buckets")
    blocks = stored.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    copies = F.ceil(F.count("*") / (4 * block)).cast("int").alias("copies")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, ids, units = None, [], None, None
        for key, part in segments(batches, "cell"):
            if key != cell:
                cell, held, units = key, [], None
            asks = np.asarray(part.column("asks"))
            border = int((~asks).sum())  # a cell's stored rows come first
            if border:
                held.append(part.slice(0, border))
            if border == part.num_rows or not held:
                continue
            if units is None:
                stored_rows = pa.Table.from_batches(held).combine_chunks()
                ids, units = np.asarray(stored_rows.column("id")), matrix(stored_rows.column("embedding").chunk(0), length)
                order = np.argsort(ids, kind="stable")
                ids, units = ids[order], units[order]
            for at in range(border, part.num_rows, 256):
                visitors = part.slice(at, 256)
                own, wanted = np.asarray(visitors.column("id")), matrix(visitors.column("embedding"), length)
                # Rounded, because equal vectors can differ in the last digits of a matrix product.
                scores = np.round(wanted @ units.T, 12)
                scores[own[:, None] == ids[None, :]] = -9
                least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                who, what = np.nonzero((scores >= least[:, None]) & (scores > -9))
                order = np.lexsort((what, -scores[who, what], who))
                who, what = who[order], what[order]
                first = np.arange(len(who)) - np.searchsorted(who, who) < k
                who, what = who[first], what[first]
                exact = (wanted[who] * units[what]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(own[who]), pa.array(ids[what]), pa.array(exact)], ["query_id", "vec_id", "score"])

    def search(visits: DataFrame, cut: DataFrame) -> DataFrame:
        """``cut`` says how many blocks each bucket has, and how many copies of them its visitors share."""
        each = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
        one_of = lambda seed, number: F.pmod(F.xxhash64(F.lit(seed), "id"), F.col(number)).cast("int")
        vector = ["id", "embedding"]
        held = stored.join(cut, "bucket").select("bucket", one_of(3, "blocks").alias("block"), each("copies").alias("copy"), F.lit(False).alias("asks"), *vector)
        # A query's visits repeat its vector and shrink to little when they are shuffled, so their size misleads
        # adaptive execution into a broadcast. The hint rules that out.
        visitors = visits.join(cut.hint("merge"), "bucket").select("bucket", each("blocks").alias("block"), one_of(4, "copies").alias("copy"), F.lit(True).alias("asks"), *vector)
        cells = held.unionByName(visitors).select(F.concat_ws("-", "bucket", "block", "copy").alias("cell"), "asks", *vector)
        dealt = cells.repartition("cell").sortWithinPartitions("cell", "asks")
        found = dealt.mapInArrow(best, "query_id bigint, vec_id bigint, score double")
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    probing = asked.distinct() if share < 1 else asked.limit(0)
    calls = map_batches(probing, called, "bucket bigint").groupBy("bucket").agg(copies)
    found = staged(search(map_batches(probing, visiting, kind), staged(blocks.join(calls, "bucket"), "cells")), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.distinct().join(full, "id", "left_anti")
    if short.isEmpty():
        return found
    short = staged(short, "short-queries")
    first = blocks.where(F.col("bucket") % 64 == 0).crossJoin(short.agg(copies))
    rest = search(short.crossJoin(first.select("bucket")), first)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
