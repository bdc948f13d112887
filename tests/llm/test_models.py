"""Secret scan, toxicity and source mixing. Secrets, insults and texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from pintscope.llm.mixture import allocate, mix, source_targets, split_quotas
from pintscope.llm.secret_scan import KEY_FORMS, LEARNED, CharacterNetwork, fill_form, find_secrets, labelled_findings, rule_spans, train_network
from pintscope.llm.toxicity import SeverityModel, fit_severity, score_severity, text_features, train_on_labels


def plain_rules(text):
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A):
        found += [(m.start(), 0, m.end(), "assign")] if len(m[2]) >= 12 else []
    for kind, (pattern, least) in enumerate(((r"AKIA[A-Z0-9]+", 18), (r"[0-9a-f]+", 16))):
        found += [(m.start(), kind + 1, m.end(), ("access", "hex")[kind]) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    parts = ["password", "TOKEN", "Api_Key", "apikey", "ſecret", "=", ":", " ", '"', "AKIA", "0123456789abcdef", "ABCDEFGH12", "x", "é", "\n", "-", "AKIAAKIA0123456789"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert rule_spans(text) == plain_rules(text), text


def test_network_learns_the_surroundings_and_keeps_its_recall(make_docs, odd_texts):
    rng = random.Random(2)
    value = lambda: "".join(rng.choice("ABCDEFGHJKMNPQRSTUVWXYZ23456789") for _ in range(20))
    row = lambda lead: (f"{lead} {value()} and so on", len(lead) + 1, 20)
    rows = [row(lead) for _ in range(600) for lead in ("the credential is", "order number was")]
    network = train_network(rows, [1, 0] * 600)
    fresh = [row(lead) for _ in range(100) for lead in ("the credential is", "order number was")]
    found = network.probability(fresh) >= network.threshold
    assert found[::2].mean() >= 0.95 and found[1::2].mean() <= 0.05
    line = lambda: f"password=abcdefabcdef12345\nthe credential is {value()} and so on"
    found = find_secrets(make_docs([*odd_texts, *((i, line()) for i in range(50, 70))]), network).collect()
    spans = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in found}
    assert len(found) == len(odd_texts) + 20 and spans[7] == []
    assert all(spans[i][:2] == ["assign", "hex"] for i in range(50, 70))
    assert sum(spans[i][2:] == [LEARNED] for i in range(50, 70)) >= 15
    assert find_secrets(make_docs([])).count() == 0


def test_keys_of_unseen_forms_are_found_and_listed_by_start(make_docs):
    rng = random.Random(8)
    harmless = [(f"see {w} there", 4, len(w)) for w in ("".join(rng.choice(("lo", "re", "mi", "tan", "sel")) for _ in range(6)) for _ in range(1500))]
    held_out, known = KEY_FORMS[2:5], KEY_FORMS[:2] + KEY_FORMS[5:]
    network = train_network(*labelled_findings(harmless[:1000], known, 2000))
    rows, labels = labelled_findings(harmless[1000:], held_out, 600, seed=5)
    found, labels = network.probability(rows) >= network.threshold, np.array(labels)
    assert found[labels == 1].mean() >= 0.95 and found[labels == 0].mean() <= 0.01
    key = lambda: fill_form(rng.choice(held_out), rng, [])
    docs = make_docs([(i, f"Use {key()} or password=abcdefabcdef12345 for it") for i in range(40)])
    spans = [[s["kind"] for s in r["spans"]] for r in find_secrets(docs, network).collect()]
    assert sum(kinds == [LEARNED, "assign", "hex"] for kinds in spans) >= 36


def test_a_very_long_candidate_is_judged_in_pieces():
    rng = np.random.default_rng(1)
    net = CharacterNetwork(rng.normal(size=(5, 256, 4)).astype(np.float32), np.zeros(4, np.float32), rng.normal(size=5))
    text = "".join(rng.choice(list("abcXYZ019"), 20_000))
    letters, starts = net.letters([(text, 3, 19_000)], 5)
    whole = np.maximum(net.responses(letters).max(0), 0) @ net.output[:-1] + net.output[-1]
    assert np.allclose(net.raw([("short one", 0, 5), (text, 3, 19_000)])[1], whole)


def test_toxicity_tells_grades_apart(spark, make_docs, odd_texts):
    rng = random.Random(3)
    plain, rude = [f"{a}{b}" for a in ("ma", "ro", "ti", "ne") for b in ("lor", "pen", "sk", "dal", "xo")], ["grobian", "lumpen", "schuft"]
    make = lambda bad: " ".join([rng.choice(plain) for _ in range(60)] + [f"{w}{rng.choice(['', 'en', 'ig'])}" for w in rude[:bad]]).title()
    texts, grades = zip(*((make(g), g) for _ in range(120) for g in (0, 0, 1, 3)))
    model = fit_severity(*text_features(texts), [min(g, 2) for g in grades])
    assert len(model.cuts) == 2 and model.cuts[0] <= model.cuts[1]
    rows = [(i, make(g)) for i, g in enumerate((0, 1, 3) * 60)]
    scores = {r["doc_id"]: (r["severity"], r["toxic_probability"]) for r in score_severity(make_docs(rows), model).collect()}
    means = [np.mean([scores[i][0] for i in range(g, 180, 3)]) for g in range(3)]
    assert means[0] < 0.3 < means[1] < means[2]
    assert np.mean([(scores[i][1] >= 0.5) == (i % 3 > 0) for i in scores]) >= 0.95

    docs = make_docs([(i, t) for i, t in enumerate(texts)] + [(None, "x")])
    labels = spark.createDataFrame([(i, int(g > 0)) for i, g in enumerate(grades)] + [(1, None), (None, 1), (9999, 1), (0, 1), (0, 0)], "doc_id bigint, toxic int")
    trained = score_severity(make_docs(rows + odd_texts), train_on_labels(docs, labels)).collect()
    assert len(trained) == 180 + len(odd_texts)
    assert all((r["toxic_probability"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in trained[:180]) and all(r["toxic_probability"] < 0.5 for r in trained[180:])
    assert score_severity(make_docs(rows), train_on_labels(docs, labels.limit(0))).where("severity > 0.01").count() == 0
    assert score_severity(make_docs([]), SeverityModel()).count() == 0


def test_targets_share_out_what_capped_sources_leave():
    assert source_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    got = source_targets([10, 0, 1000, 500], [1, 2, 3, 1])
    assert got[:2] == [30, 0] and np.isclose(sum(got), 1510) and np.isclose(got[2], 3 * got[3])
    assert source_targets([], []) == [] and source_targets([0, 0], [1, 2]) == [0, 0]


def test_the_splitting_tree_keeps_every_quota():
    quotas = np.array([1000, 0, 37, 5])
    shards = split_quotas(quotas, 7, np.random.default_rng(1))
    assert len(shards) == 7 and (sum(shards) == quotas).all() and {int(s.sum()) for s in shards} <= {148, 149}


def test_mix_comes_near_its_targets_and_reruns_agree(make_docs, odd_texts):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randrange(1, 60), ("a", "b", None, "small")[min(3, rng.randrange(40) // 13)]) for i in range(2000)]
    rows += [(i, t, "odd") for i, t in odd_texts if i != 12]
    docs = make_docs(rows)
    plan = allocate(docs, shards=8).collect()
    taken, facts = defaultdict(int), {}
    for r in plan:
        assert len(r["shards"]) <= 3 and all(0 <= s < 8 for s in r["shards"])
        taken[r["source"]] += r["size"] * len(r["shards"])
        facts[r["source"]] = (r["source_size"], r["target"])
    assert len(plan) == len(rows) and sum(r["size"] for r in plan) == sum(len((t or "").split()) for _, t, _ in rows)
    for source, (size, target) in facts.items():
        assert target <= 3 * size + 1e-6 and abs(taken[source] - target) <= max(6, 0.02 * target), source
    mixed = [(r["doc_id"], r["text"]) for r in mix(docs, shards=8).collect()]
    assert sum(len((t or "").split()) for _, t in mixed) == sum(taken.values())
    assert mixed == [(r["doc_id"], r["text"]) for r in mix(docs, shards=8).collect()]
    clashing = docs.withColumnsRenamed({"row": "mix_shard", "lang": "mix_id"})
    assert {(r["mix_shard"], r["mix_id"], r["shards"]) for r in mix(clashing, shards=8).collect()} == {("x", "en", 1)}
    assert allocate(make_docs([])).count() == 0 and mix(make_docs([])).count() == 0
