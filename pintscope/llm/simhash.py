"""Near-duplicate documents by SimHash fingerprints, joined under a pigeonring filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pintscope.llm.common import NO_ID, map_batches, packed, staged, text_hash
from pintscope.llm.components import connected_components

SHINGLE_SEED = 42
PIECE = 1 << 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased and ASCII white space separates words. A text of fewer words has one shingle with
    all of them; a text without words (or NULL) has fingerprint zero. A bit is set if it is set in over
    half the shingle hashes. Shingles are hashed and counted in pieces, so memory stays bounded for texts
    of any length.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(words, len(found))
    first, last = starts[: len(found) - span + 1].tolist(), ends[span - 1 :].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), PIECE):
        hashes = np.array([digest(line[a:b], SHINGLE_SEED) for a, b in zip(first[at : at + PIECE], last[at : at + PIECE])], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (bigint, the same 64 bits) of every row of ``docs``."""

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column("text")
        values = np.fromiter((fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts)).view(np.int64)
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(values)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_hash(docs["text"]).alias("text_hash"),
        F.col("text").cast("binary").alias("text"),
    )
    return map_batches(rows, hashed, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _ring_mask(start: int, stop: int) -> int:
    """The bits from ``start`` up to ``stop`` on a ring of 64."""
    return sum(1 << bit % 64 for bit in range(start, stop))


def _bits(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint"))


def ring_keys(distance: int, count: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Join keys for ``count`` fingerprints: the bits that each key compares, and the checks that follow it.

    The 64 bits form a ring of ``distance + 2`` segments. If two values differ in at most ``distance`` bits,
    some segment starts a chain in which the first n segments together differ in at most
    n * distance / (distance + 2) bits, for every n. So the chain's head is equal, and the segments after it
    differ in one bit at most: cut into parts, all of these but one are equal. A key is the head with all parts
    but one. More parts make longer keys, but also more of them; there are just as many as it takes for a key to
    have at least one value per fingerprint, or for the longest key. Each check is a mask and the most bits
    that may differ in it.
    """
    segments = distance + 2
    edges = [64 * i // segments for i in range(2 * segments + 1)]
    allowed = [length * distance // segments for length in range(segments + 1)]
    head, reach = allowed.index(1) - 1, len([most for most in allowed if most < 2]) - 1
    found, width = [], 0
    for parts in range(2, 9):
        keys = []
        for start in range(segments):
            first, border, last = edges[start], edges[start + head], edges[start + reach]
            cuts = [border + (last - border) * i // parts for i in range(parts + 1)]
            chain = [(_ring_mask(first, edges[start + length]), allowed[length]) for length in range(head + 1, segments + 1)]
            keys += [(_ring_mask(first, last) & ~_ring_mask(a, b), chain) for a, b in zip(cuts, cuts[1:])]
        shortest = min(mask.bit_count() for mask, _ in keys)
        if shortest > width:
            found, width = keys, shortest
        if 1 << width >= count:
            break
    return found


def linked_fingerprints(distinct: DataFrame, distance: int = 3, count: int | None = None) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``distance`` bits; none is missed.

    Fingerprints meet on the keys of ``ring_keys``, which grow with their number (``count``, by default that
    of the rows), so that few others meet there by chance. The longer chains prune what meets before the full bit
    count. At most 43,744 values lie within three bits of a fingerprint, whatever the corpus size, so a
    group of copies can't turn into all of its pairs.
    """
    if distance < 1:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keys = ring_keys(distance, distinct.count() if count is None else count)
    slots = F.array(*[F.struct(F.lit(slot).alias("slot"), _bits(F.col("fingerprint"), mask).alias("bits")) for slot, (mask, _) in enumerate(keys)])
    keyed = distinct.select("fingerprint", F.explode(slots).alias("key")).select("fingerprint", "key.*")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    differs = F.col("a").bitwiseXOR(F.col("b"))
    parts = len(keys) // (distance + 2)
    chains = F.lit(False)
    for first in range(0, len(keys), parts):
        chain = F.col("slot").between(first, first + parts - 1)
        for mask, most in keys[first][1]:
            chain &= F.bit_count(_bits(differs, mask)) <= most
        chains |= chain
    near = left.join(right, ["slot", "bits"]).where(F.col("a") < F.col("b")).where((F.bit_count(differs) <= distance) & chains)
    return near.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id, group_fingerprint, text_hash``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links between fingerprints at
    most ``distance`` bits apart; ``group_fingerprint`` is the same for all rows of a group and no others.
    Copies share a fingerprint and are linked through it, never pair by pair. Rows without a ``doc_id``
    take part; a group of nothing else has a NULL ``component_id``. Repeated rows give repeated results;
    further columns are ignored; an empty table gives an empty one.
    """
    marks = staged(fingerprints(docs, words), "simhash")
    distinct = staged(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(distinct, distance))
    linked = roots.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    known = linked.join(smallest, "component").select("fingerprint", "component", "smallest_id")
    groups = distinct.join(known, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("smallest_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("group_fingerprint"),
    )
    # Written first, so that the join below has two plain shuffles and Spark splits a fingerprint with very many copies.
    return marks.join(staged(groups, "simhash-groups"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "group_fingerprint", "text_hash"
    )


def keep_one_per_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    A row without a ``doc_id`` stays only in a group of nothing else. Among rows with the same smallest
    ``doc_id``, the one with the smallest text hash stays, and of equal rows one.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = near_duplicates(docs, words, distance).groupBy("group_fingerprint").agg(F.min(row).alias("kept")).select("kept.*")
    keyed = docs.select(packed(docs).alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("kept_id"), text_hash(docs["text"]).alias("kept_hash"))
    return keyed.join(kept, ["kept_id", "kept_hash"], "left_semi").dropDuplicates(["kept_id", "kept_hash"]).select("row.*")
