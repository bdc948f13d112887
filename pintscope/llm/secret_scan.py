"""Secrets in text: fixed rules, and a character network over every candidate and its surroundings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.common import hash_sample, map_batches, slices, staged

#: The rules, in the order in which findings at the same place are listed: pattern, group, least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
SEPARATOR = re.compile(r"[:=]")
BEFORE, AFTER = 32, 16
#: Characters of a long candidate that are looked at together.
PIECE = 4096
SPAN = "array<struct<kind:string,start:int,stop:int>>"
FOUND = f"doc_id bigint, base {SPAN}, candidates array<struct<start:int,stop:int,lead:int,window:string,known:boolean>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """The rules' findings by start, then by rule. Positions count code points; the end isn't part of it.

    Findings of one rule don't overlap and are taken from the left; one whose value is too short is dropped.
    """
    found = []
    pattern, group, least = RULES["assign"]
    if SEPARATOR.search(text):
        found += [("assign", m.start(), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    # The other rules' findings have no characters but those of a candidate.
    for run in CANDIDATE.finditer(text):
        for kind in ("access", "hex"):
            pattern, group, least = RULES[kind]
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text, *run.span()) if len(m[group]) >= least]
    order = list(RULES)
    return sorted(found, key=lambda span: (span[1], order.index(span[0]), span[2]))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, base, candidates`` of every row: the rules' spans, and all runs of twelve or more secret-like characters.

    A candidate comes with the 32 characters before it and the 16 after it. NULL and empty texts have none.
    """

    def scanned(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "text"):
            bases, candidates = [], []
            for text in part.column("text").to_pylist():
                text = text or ""
                base = rule_spans(text)
                rows, at = [], 0
                for match in CANDIDATE.finditer(text):
                    start, stop = match.span()
                    while at < len(base) and base[at][2] <= start:
                        at += 1
                    known = any(s < stop and e > start for _, s, e in base[at : at + 4])
                    first = max(0, start - BEFORE)
                    rows.append({"start": start, "stop": stop, "lead": start - first, "window": text[first : stop + AFTER], "known": known})
                bases.append([{"kind": k, "start": s, "stop": e} for k, s, e in base])
                candidates.append(rows)
            span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
            row = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lead", pa.int32()), ("window", pa.string()), ("known", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bases, span), pa.array(candidates, row)], ["doc_id", "base", "candidates"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), scanned, FOUND)


@dataclass
class CharacterNetwork:
    """One convolution over characters, the highest response of each channel, and a logistic output.

    Candidate and surrounding characters have letters of their own, so a channel can learn a key word
    before the value as well as the shape of the value. ``slope`` and ``shift`` calibrate the output;
    findings need ``threshold``.
    """

    filters: np.ndarray  # width x letters x channels
    bias: np.ndarray
    output: np.ndarray
    shift: float = 0.0
    slope: float = 1.0
    threshold: float = 1.0

    @staticmethod
    def letters(rows: list[tuple[str, int, int]], width: int) -> tuple[np.ndarray, np.ndarray]:
        """All windows (text, lead, length) in one row of letters, and where each begins. Letter 0 pads."""
        parts, starts, at = [], [], 0
        pad = np.zeros(width - 1, np.int16)
        for text, lead, length in rows:
            own = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.int16)
            own[lead : lead + length] += 128
            parts += [own, pad]
            starts.append(at)
            at += len(own) + len(pad)
        return np.concatenate([*parts, pad]) if parts else pad, np.array(starts, np.int64)

    def responses(self, letters: np.ndarray) -> np.ndarray:
        width = len(self.filters)
        count = len(letters) - width + 1
        return sum((self.filters[k][letters[k : k + count]] for k in range(width)), self.bias)

    def highest(self, rows: list[tuple[str, int, int]]) -> np.ndarray:
        """Each channel's highest response to each row. A long candidate goes through in pieces."""
        width = len(self.filters)
        letters, starts = self.letters(rows, width)
        if len(rows) > 1:
            return np.maximum.reduceat(self.responses(letters), starts, axis=0)
        pieces = range(0, len(letters) - width + 1, PIECE)
        return np.max([self.responses(letters[at : at + PIECE + width - 1]).max(axis=0) for at in pieces], axis=0, keepdims=True)

    def raw(self, rows: list[tuple[str, int, int]]) -> np.ndarray:
        long = [i for i, row in enumerate(rows) if len(row[0]) > PIECE]
        short = sorted(set(range(len(rows))).difference(long))
        top = np.zeros((len(rows), len(self.bias)), np.float32)
        for part in [short[at : at + 1024] for at in range(0, len(short), 1024)] + [[i] for i in long]:
            top[part] = self.highest([rows[i] for i in part])
        return np.maximum(top, 0) @ self.output[:-1] + self.output[-1]

    def probability(self, rows: list[tuple[str, int, int]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(rows) + self.shift, -40, 40))) if rows else np.zeros(0)


def train_network(
    rows: list[tuple[str, int, int]], labels: list[int], recall: float = 0.99, width: int = 5, channels: int = 16, epochs: int = 12, seed: int = 7
) -> CharacterNetwork:
    """Trains on labelled candidates; a fifth of them, held out, calibrates the output and sets the threshold.

    The threshold still finds the share ``recall`` of the held-out secrets with the fewest false findings;
    it lies halfway down to the next harmless candidate. With candidates of one kind only, or fewer than
    twenty, the network finds nothing.
    """
    rng = np.random.default_rng(seed)
    net = CharacterNetwork(rng.normal(0, 0.1, (width, 256, channels)).astype(np.float32), np.zeros(channels, np.float32), rng.normal(0, 0.1, channels + 1))
    truth = np.array(labels, float)
    if len(rows) < 20 or len(set(labels)) < 2:
        net.threshold = 2.0
        return net
    order = rng.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    state = {name: [np.zeros_like(getattr(net, name)), np.zeros_like(getattr(net, name))] for name in ("filters", "bias", "output")}
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 64)):
            letters, starts = net.letters([rows[i] for i in batch], width)
            answers = net.responses(letters)
            ends = np.append(starts[1:], len(answers))
            peak = np.array([s + answers[s:e].argmax(0) for s, e in zip(starts, ends)])
            top = np.take_along_axis(answers, peak, 0)
            active = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ net.output[:-1] + net.output[-1], -40, 40))) - truth[batch]) / len(batch)
            back = error[:, None] * net.output[:-1] * (top > 0)
            slopes = {"filters": np.zeros_like(net.filters), "bias": back.sum(0), "output": np.append(error @ active, error.sum())}
            for k in range(width):
                np.add.at(slopes["filters"][k], (letters[peak + k], np.arange(channels)), back)
            step += 1
            for name, slope in slopes.items():
                mean, square = state[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value = getattr(net, name)
                value -= (0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(value.dtype)
    raw, answer = net.raw([rows[i] for i in held]), truth[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(net.slope * raw + net.shift, -40, 40))) - answer
        net.slope -= 0.1 * float((error * raw).mean() / (1 + (raw**2).mean()))
        net.shift -= 0.1 * float(error.mean())
    secrets = np.sort(net.probability([rows[i] for i in held if truth[i]]))
    others = net.probability([rows[i] for i in held if not truth[i]])
    highest = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 2.0
    net.threshold = (highest + float(others[others < highest].max(initial=0))) / 2
    return net


#: Forms of issued keys: text with a letter for each random character, and what the letters stand for.
KEY_FORMS = (
    "ghp_" + "x" * 36, "glpat-" + "x" * 20, "sk_live_" + "x" * 24, "npm_" + "x" * 36, "AIza" + "x" * 35, "x" * 40, "hf_" + "l" * 34,
    "xoxb-" + "d" * 12 + "-" + "d" * 12 + "-" + "x" * 24, "SG." + "x" * 22 + "." + "x" * 43, "eyJ" + "x" * 33 + ".eyJ" + "x" * 60 + "." + "x" * 43,
)
#: Harmless text of the same characters, written likewise.
HARMLESS_FORMS = (
    "w/w/w.w", "w_w_w_w", "wWwWw", "w-w-w-w.w", "vd.dd.d-w.d", "w.w.w.w", "dddd-dd-dd_dd.dd.dd", "ISO-dddd-d.w", "ddd.ddd.ddd.dd", "w.dd-w", "978-d-dd-dddddd-d",
    "www=wwww", "CC", "CCCC", "C_C_C", "C-C.", "--------------------", "....................", "w-dddddddd", "wwwwwwwwwwww", "WWWWWWWWWWWW",
)
STANDS_FOR = {"x": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "l": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "d": "0123456789"}
NO_CONTEXT = ("", 0, 0)


def fill_form(form: str, random: Random, words: list[str]) -> str:
    """A random text of a form: a key, or with ``words`` harmless text in which w, W and C stand for a word, a title and capitals."""
    if words:
        case = {"w": str, "W": str.title, "C": str.upper}
        text = "".join(case[c](random.choice(words)) if c in case else random.choice(STANDS_FOR["d"]) if c == "d" else c for c in form)
        return text if len(text) >= 12 else text + text
    plain = next((i for i, c in enumerate(form) if form[i : i + 6] in (c * 6,)), 0)
    return form[:plain] + "".join(random.choice(STANDS_FOR.get(c, c)) for c in form[plain:])


def harmless_candidates(found: DataFrame, most: int = 4000) -> list[tuple[str, int, int]]:
    """About ``most`` candidates of the corpus, twice as many at most, that no rule finds: text, lead and length.

    They are picked by hash. Only candidates of up to 512 characters serve for training; all are classified.
    """
    rows = found.select(F.explode("candidates").alias("c")).select("c.*").where("NOT known AND stop - start <= 512")
    rows = staged(rows.select("window", "lead", (F.col("stop") - F.col("start")).alias("length")).distinct(), "harmless-candidates")
    return sorted(tuple(row) for row in hash_sample(rows, most, "window", "lead").collect())


def labelled_findings(
    harmless: list[tuple[str, int, int]], forms: tuple[str, ...] = KEY_FORMS, count: int = 4000, seed: int = 11
) -> tuple[list[tuple[str, int, int]], list[int]]:
    """Labelled candidates to train on: made-up keys of ``forms`` and harmless look-alikes in the corpus' own contexts.

    ``count`` keys and half as many look-alikes take the place of candidates in ``harmless``, which come
    on top as further harmless ones.
    """
    random = Random(seed)
    words = [w for text, lead, length in harmless for w in re.findall("[a-z]{3,8}", text[lead : lead + length])][:5000] or ["some", "plain", "words"]
    planted = []
    for i in range(count + count // 2):
        text, lead, length = random.choice(harmless or [NO_CONTEXT])
        value = fill_form(random.choice(forms), random, []) if i < count else fill_form(random.choice(HARMLESS_FORMS), random, words)
        planted.append((text[:lead] + value + text[lead + length :], lead, len(value)))
    return planted + harmless, [1] * count + [0] * (len(planted) - count + len(harmless))


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs``: the rules' spans and those that the network adds, by start.

    The network judges every candidate; where no rule found anything and its probability reaches the
    threshold, it adds a span of kind ``learned``. Without a ``network``, one is trained on keys of many
    forms, made up and planted into contexts of these documents, and on harmless candidates. Of spans with
    one start, the rules' come first, in their order. Repeated rows give repeated results; further columns
    are ignored.
    """
    found = staged(scan(docs), "secret-candidates")
    network = network or train_network(*labelled_findings(harmless_candidates(found)))
    order = [*RULES, LEARNED]
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judged(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        net, all_spans = shared.value, []
        for at in range(0, batch.num_rows, 64):
            part = batch.slice(at, 64).to_pylist()
            rows = [(i, c) for i, row in enumerate(part) for c in row["candidates"] or ()]
            spans = [list(row["base"] or ()) for row in part]
            for first in range(0, len(rows), 1024):
                some = rows[first : first + 1024]
                chances = net.probability([(c["window"], c["lead"], c["stop"] - c["start"]) for _, c in some])
                for (i, c), chance in zip(some, chances):
                    if chance >= net.threshold and not c["known"]:
                        spans[i].append({"kind": LEARNED, "start": c["start"], "stop": c["stop"]})
            all_spans += [sorted(own, key=lambda s: (s["start"], order.index(s["kind"]))) for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(all_spans, batch.schema.field("base").type)], ["doc_id", "spans"])

    return map_batches(found, judged, f"doc_id bigint, spans {SPAN}")
