"""Importance resampling and centroid clustering against plain calculations on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pintscope.llm.centroids import cluster_vectors, nearest_centroids
from pintscope.llm.importance import Features, resample


def runs_of_words(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_calculation(spark, make_docs, odd_texts, longest):
    rng = random.Random(1)
    vocabulary = ["Heron", "lake", "don't", "Größe", "ÄON", "x-1", "it's", "12", "reed;wind", "naïve—text", "_under_score", "\x7f"]
    make = lambda n: rng.choice(" \n\t").join(rng.choice(vocabulary) for _ in range(n))
    rows = odd_texts + [(i, make(rng.randrange(60))) for i in range(100, 220)]
    target = [(i, make(30) + " lake lake") for i in range(8)] + [(None, None)]
    buckets = 50
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    ours, theirs = (Counter(bucket(f) for _, t in side for f in runs_of_words(t, longest)[1]) for side in (rows, target))
    s_all, t_all = sum(ours.values()), sum(theirs.values())
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (s_all + buckets) / ((ours[b] + 1) * (t_all + buckets)))) for b in range(buckets)]
    want = []
    for i, text in rows:
        n_words, found = runs_of_words(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        want.append([n_words, i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    enough = sorted((w for w in want if w[0] >= 20), key=lambda w: (-w[4], w[1]))
    for place, w in enumerate(enough[: 30 * len(enough) // 100]):
        w[5] = place + 1
    got = resample(make_docs(rows), make_docs(target), Features(longest, buckets), percent=30)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(tuple(w[1:])) for w in want)
    assert resample(make_docs([]), make_docs(target)).count() == 0
    assert resample(make_docs(rows[:5]), make_docs([])).count() == 5


def plain_clusters(rows, count, length, rounds):
    kept = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((far(v, c), number) for number, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest(c)) for i, c, d in found)


@pytest.mark.parametrize("count", [5, 700])
def test_clusters_equal_plain_rounds(spark, count):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 4, 1, 8).astype(np.float32).tolist()) for i in range(300)] + [(400 + i, [0.5] * 8) for i in range(60)]
    odd = [(900, None), (901, []), (902, [1.0] * 7), (903, [1.0, None] + [0.0] * 6), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, 3) for i, v in rows + odd], "vec_id bigint, embedding array<float>, cluster int")
    got = cluster_vectors(df, count=count, length=8).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows + odd, count, 8, 3)
    assert cluster_vectors(df.limit(0), length=8).count() == 0


def test_huge_components_are_bounded(spark):
    df = spark.createDataFrame([(1, [3e38, -3e38]), (2, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id bigint, embedding array<float>")
    assert [r["distance"] for r in cluster_vectors(df, count=1, length=2).orderBy("vec_id").collect()][1] > 0


def test_nearest_centroids_with_ties():
    rng = np.random.default_rng(3)
    for length in (1, 3, 20):
        vectors, centroids = rng.integers(-4, 5, (500, length)), rng.integers(-4, 5, (12, length))
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        number, distance = nearest_centroids(vectors, centroids)
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()
