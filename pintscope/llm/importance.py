"""Drawing documents that resemble a target collection, by hashed word features.

Words come from a Regex Split of the tokenizers library, which needs no training and returns each word with
its offsets. Runs of up to ``longest`` words are cut out as windows between two offsets and hashed into
buckets. How much more often a bucket occurs in the target than in the corpus is its gain; a document's
weight is the sum over its features. Adding Gumbel noise to the weights and taking the highest scores draws
without replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pintscope.llm.chunks import shared_memo
from pintscope.llm.common import map_batches, slices, staged

#: Everything but ASCII letters in lower case, ASCII digits and characters beyond ASCII separates words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000


def split_words(chunks: list[bytes]) -> list[tuple[bytes, ...]]:
    """The words of every chunk of ASCII-lowered text; a chunk is what stands between white space."""
    splitter = Split(Regex(WORD), "removed", invert=True)
    texts = [chunk.decode() for chunk in chunks]
    ends = accumulate(len(text) + 1 for text in texts)
    words, found = iter([*splitter.pre_tokenize_str(" ".join(texts)), (None, (math.inf, 0))]), []
    word, (start, _) = next(words)
    for end in ends:
        own = []
        while start < end:
            own.append(word.encode())
            word, (start, _) = next(words)
        found.append(tuple(own))
    return found


def feature_buckets(words: list[bytes], features: Features) -> np.ndarray:
    """The bucket of every run of words: those of one word first, then those of two, and so on."""
    parts = [np.fromiter(map(crc32, words), np.uint32, len(words))]
    if features.longest > 1:
        joined = b" ".join(words)
        ends = np.fromiter(accumulate(len(w) + 1 for w in words), np.int64, len(words)) - 1
        starts = np.append(0, ends[:-1] + 1)
        for run in range(2, min(features.longest, len(words)) + 1):
            windows = zip(starts[: len(words) - run + 1].tolist(), ends[run - 1 :].tolist())
            parts.append(np.fromiter((crc32(joined[s:e]) for s, e in windows), np.uint32, len(words) - run + 1))
    return (np.concatenate(parts) % features.buckets).astype(np.int32)


def hashed_features(rows: DataFrame, features: Features, *keys: str) -> DataFrame:
    """``keys, n_words, buckets`` of every row's whole ``text``; NULL and empty texts have no words."""

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        memo = shared_memo(("words",), lambda: split_words, 2_000_000)
        for part in slices(batch, "text"):
            counts, found = [], []
            for text in part.column("text"):
                words = list(chain.from_iterable(memo.whole((text.as_py() or "").encode().lower())))
                counts.append(len(words))
                found.append(feature_buckets(words, features))
            ends = np.append(0, np.cumsum([len(f) for f in found]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keys), pa.array(counts, pa.int64()), lists], [*keys, "n_words", "buckets"])

    kept = rows.select(*[F.col(k).cast("bigint").alias(k) for k in keys], F.col("text").cast("string").alias("text"))
    return map_batches(kept, hashed, ", ".join([*(f"{k} bigint" for k in keys), "n_words bigint", "buckets array<int>"]))


def histogram(hashed: DataFrame, features: Features) -> np.ndarray:
    """How many features fall into each bucket. The driver gets one number per bucket."""
    counts = np.zeros(features.buckets, np.int64)
    for bucket, count in hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies, target to corpus, rounded down."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the sum of the gains of every document's features."""

    def summed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        lists = batch.column("buckets")
        sums = np.append(0, np.cumsum(gains[np.asarray(lists.flatten())]))
        lengths = np.asarray(lists.value_lengths()).astype(np.int64)
        ends = np.cumsum(lengths)
        columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(lengths), pa.array(sums[ends] - sums[ends - lengths])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(hashed, summed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place from the highest score down, ties to the smaller ``doc_id``.

    Ranges of the order go to different tasks; a row's place is its position in its range plus the length
    of all ranges before, one number per range.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The upper bits of this id count partitions, the lower 33 the rows within one.
    dealt = staged(dealt.withColumn("place", F.monotonically_increasing_id()), "ranked-documents")
    part = F.shiftright("place", 33).cast("int")
    sizes = dict(dealt.groupBy(part).count().collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    earlier = F.get(F.array(*[F.lit(n).cast("bigint") for n in before]), part)
    return dealt.withColumn("rank", earlier + F.col("place").bitwiseAND(2**33 - 1) + 1).drop("place")


def resample(
    docs: DataFrame, target: DataFrame, features: Features = Features(), percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``; drawn ones have a rank.

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred are drawn (rounded down):
    those with the highest scores, ties to the smaller ``doc_id``. ``target`` holds the texts that they
    should resemble. Noise depends on ``seed`` and ``doc_id`` only, so reruns agree; rows with the same
    ``doc_id`` share it. Without any text on either side all gains come from smoothing alone. Empty tables
    give no rows; further columns are ignored.
    """
    hashed = staged(hashed_features(docs, features, "doc_id"), "word-features")
    gains = bucket_gains(histogram(hashed, features), histogram(hashed_features(target, features), features))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = staged(weigh(hashed, gains).withColumn("score", F.col("weight") + noise), "scored-documents")
    enough = F.col("n_words") >= least_words
    ranked = _ranked(scored.where(enough))
    drawn = percent * scored.where(enough).count() // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rows = ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
