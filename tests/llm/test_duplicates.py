"""Near duplicates, repeated lines and neighbours against brute force on made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from pintscope.llm.components import connected_components
from pintscope.llm.embedding_dedup import CapFilters, link_embeddings
from pintscope.llm.line_dedup import LineRuns, drop_repeated_lines, line_hashes
from pintscope.llm.neighbours import fitted_tables, nearest_neighbours
from pintscope.llm.simhash import keep_one_per_group, linked_fingerprints, near_duplicates, ring_keys


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    links += [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == groups({n for link in real for n in link}, real)


def simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_pair_within_the_distance_is_found(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for flips in (1, 2, 3, 4):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for distance, count in ((1, None), (2, None), (3, None), (3, 10**9), (5, None)):
        got = {tuple(r) for r in linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance, count).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}


def test_keys_grow_with_the_number_of_fingerprints():
    for count, most_keys in ((10**4, 10), (10**7, 10), (10**9, 20), (10**10, 35)):
        keys = ring_keys(3, count)
        assert len(keys) <= most_keys
        assert count <= 1 << min(mask.bit_count() for mask, _ in keys)
    masks = [mask for mask, _ in ring_keys(3, 10**10)]
    differences = [sum(1 << b for b in bits) for bits in itertools.combinations(range(64), 3)]
    assert all(any(not difference & mask for mask in masks) for difference in differences)


def test_near_duplicates_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = list(odd_texts)
    for i in range(20, 60, 4):
        base = [rng.choice(words) for _ in range(400)]
        for j in range(4):
            copy = base.copy()
            copy[rng.randrange(400)] = "CHANGED"
            rows.append((i + j, " ".join(copy)))
    prints = [(i, simhash(t)) for i, t in rows]
    distinct = {p for _, p in prints}
    root = groups(distinct, [(a, b) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= 3])
    smallest = defaultdict(lambda: None)
    for i, p in prints:
        if i is not None:
            smallest[root[p]] = i if smallest[root[p]] is None else min(i, smallest[root[p]])
    got = near_duplicates(make_docs(rows)).collect()
    assert sorted(map(str, ((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in got))) == sorted(str((i, p, smallest[root[p]])) for i, p in prints)
    docs = make_docs(rows)
    kept = keep_one_per_group(docs).collect()
    assert all(r["kept_id"] == 2 and r["row"] == "x" for r in kept)
    assert kept[0].asDict().keys() == set(docs.columns) and len(kept) == len(set(root.values()))
    assert len({root[simhash(r["text"])] for r in kept}) == len(kept)
    assert near_duplicates(make_docs([])).count() == 0


def brute_lines(rows, least=10):
    blank = " \t\n\x0b\x0c\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blank))
    owner = {}
    order = lambda i: 1 << 63 if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(order(i), owner.get(key(line), 1 << 64))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or owner[key(x)] == order(i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("batches", [1, 3])
def test_line_dedup_equals_brute_force(make_docs, odd_texts, batches):
    rng = random.Random(6)
    pool = ["Short", " The licence line of them all ", "the LICENCE line of them all\r", "Ärger mit Zeilen", "ärger mit Zeilen", "", *(f"Line number {i} of many" for i in range(12))]
    rows = list(odd_texts) + [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(12)))) for i in range(20, 60)]
    got = drop_repeated_lines(make_docs(rows), batches=batches).collect()
    assert sorted(str((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"] or "")) for r in got) == sorted(map(str, brute_lines(rows)))


def test_lines_of_earlier_corpora_stay_known_through_merged_runs(spark, make_docs, tmp_path):
    tables = lambda: {t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")}
    before, root = tables(), f"{tmp_path}/runs"
    for i in range(5):
        # Each corpus comes in a session of its own, which knows only the folder.
        runs = LineRuns(spark, root, fanout=2, buckets=3)
        drop_repeated_lines(make_docs([(i, f"Only corpus {i} has this")]), batches=1, runs=runs)
        assert tables() - before == {name for level in runs.levels for name in level}
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    for name in tables() - before:
        spark.sql(f"DROP TABLE {name}")
    runs = LineRuns(spark, root, fanout=2)
    again = drop_repeated_lines(make_docs([(99, "\n".join(f"only corpus {i} has this" for i in range(7)))]), batches=1, runs=runs)
    assert again.first()["text"] == "only corpus 5 has this\nonly corpus 6 has this"
    assert drop_repeated_lines(make_docs([])).count() == 0


@pytest.mark.parametrize("buckets", [8, 3])
def test_runs_are_joined_as_they_are_stored(spark, make_docs, buckets):
    runs = LineRuns(spark, buckets=buckets)
    for i in range(2):
        drop_repeated_lines(make_docs([(i, f"Only corpus {i} has this")]), batches=1, runs=runs)
    hashes = line_hashes(make_docs([(5, "Another line of text")])).groupBy("hash_a", "hash_b").agg({"line_doc": "min"})
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with runs.sorted_scans():
            plan = runs.unseen(hashes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # Only the new hashes are moved and sorted, once.
    assert [plan.count(step) for step in ("SortMergeJoin", "Sort [", "Exchange")] == [2, 1, 1]


def embeddings(spark, count=600, length=16, seed=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, length))
    rows = [(i, (centres[i % 20] + rng.normal(size=length) * (0.1 if i % 3 else 1)).astype(np.float32).tolist()) for i in range(count)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)]
    odd = [(2000, None), (2001, [0.0] * length), (2002, [1.0, None] + [0.0] * (length - 2)), (2003, [float("nan")] * length), (2004, [1.0] * 3), (2005, [float("inf")] * length)]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def cosines(rows):
    units = np.array([r[1] for r in rows], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    return units @ units.T


@pytest.mark.parametrize("block", [2048, 40])
def test_embedding_links_equal_brute_force(spark, block):
    rows, odd, df = embeddings(spark)
    near = cosines(rows) >= 0.9
    ids = [r[0] for r in rows]
    root = groups(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near) if a < b])
    want = {(i, int(near[k].sum()) - 1, root[i], root[i] == i) for k, i in enumerate(ids)} | {(i, 0, i, True) for i, _ in odd}
    assert {tuple(r) for r in link_embeddings(df, block=block).collect()} == want
    assert link_embeddings(df.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 50, 10])
def test_neighbours_reach_their_recall(spark, block):
    rows, odd, df = embeddings(spark)
    scores, ids = np.round(cosines(rows), 9), np.array([r[0] for r in rows])
    got = defaultdict(list)
    for r in sorted(nearest_neighbours(df.where("vec_id % 10 = 0"), df, block=block).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["vec_id"], round(r["score"], 9)))
    found = total = 0
    for k, i in enumerate(ids):
        if i % 10 == 0:
            order = [j for j in np.lexsort((ids, -scores[k])) if j != k][:5]
            want = [(int(ids[j]), float(scores[k, j])) for j in order]
            assert len(got[i]) == 5 and sorted(got[i], key=lambda x: (-x[1], x[0])) == got[i]
            found, total = found + len(set(want) & set(got[i])), total + 5
    assert len(got) == sum(i % 10 == 0 for i in ids) and found / total >= 0.9
    few = df.where("vec_id < 4 OR vec_id >= 2000")
    assert nearest_neighbours(few, few).count() == 4 * 3
    assert nearest_neighbours(df.limit(0), df).count() == 0


@pytest.mark.parametrize("block", [512, 2])
def test_exact_neighbours(spark, block):
    rows, _, df = embeddings(spark, 200)
    scores, ids = np.round(cosines(rows), 9), np.array([r[0] for r in rows])
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(df.where("vec_id % 20 = 0"), df, share=1, block=block).collect()}
    for k, i in enumerate(ids):
        if i % 20 == 0:
            order = [int(ids[j]) for j in np.lexsort((ids, -scores[k])) if j != k][:5]
            assert [got[i, rank] for rank in range(1, 6)] == order


def clustered(count, length=64, each=20, seed=4):
    """Unit vectors in clusters of ``each``, whose members have cosines of about 0.93."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // each, length)) / length**0.5
    rows = np.repeat(centres, each, 0) + rng.normal(size=(count // each * each, length)) * 0.27 / length**0.5
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_filters_follow_the_number_of_vectors():
    rng, work = np.random.default_rng(5), []
    one = clustered(4000, each=1)
    side = rng.normal(size=one.shape)
    side -= (side * one).sum(1)[:, None] * one
    two = 0.9 * one + (1 - 0.81) ** 0.5 * side / np.linalg.norm(side, axis=1)[:, None]
    for count in (10_000, 100_000, 10_000_000):
        filters = CapFilters.for_rows(64, count, 0.9)
        a, b = filters.passed(one), filters.passed(two)
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(a, b)]) >= 0.98
        # Comparisons of one vector: the filters that it passes, times what each holds.
        work.append(np.mean([len(x) for x in a]) ** 2 * count / (len(filters.parts) * filters.size**2))
    assert max(work) < 4 * min(work)


def test_queries_visit_few_rows_of_clustered_vectors(spark):
    units = clustered(20_000)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(units[::4])], "id bigint, embedding array<double>")
    tables = fitted_tables(df.where("id % 50 = 0"), df, 64, 4, 0.8)
    assert tables.visited(units[:2000:100], units, 0.8) < 0.15


def test_queries_visit_few_buckets_of_random_vectors(spark):
    rows = np.random.default_rng(2).normal(size=(4000, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id bigint, embedding array<double>")
    tables = fitted_tables(df.where("id % 50 = 0"), df, 64, 5, 0.8)
    units = rows[:20] / np.linalg.norm(rows[:20], axis=1)[:, None]
    assert np.mean([len(tables.probes(unit, 0, 0.8)) for unit in units]) < 100
