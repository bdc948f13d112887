"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding."""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.chunks import shared_memo
from pintscope.llm.common import map_batches, slices


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in set(plain) else chr(next(spare)) for b in range(256)]


class Merges:
    """A merge list over token ids."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {(self.vocab[a], self.vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.vocab[a + b] for a, b in pairs]
        letters = byte_letters()
        self.inner = [self.vocab[x] for x in letters]
        self.last = [self.vocab[x + suffix] for x in letters]
        self.lengths = [1] * (max(self.vocab.values()) + 1)
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """The number of symbols before the end of a prefix beyond which its tokens can't change any more.

        Take two texts that agree up to some point, and follow their merges by rank. ``reach[t]`` is the
        most that their first difference can have moved to the left of that point while token ``t`` stands
        at it. A merge of ``u`` with a differing ``v`` moves it by the length of ``u``: one text now has
        the merged token there and the other still has ``u``. Nothing else moves it.
        """
        length, reach = self.lengths, [0] * len(self.lengths)
        for (u, v), merged in zip(self.ranks, self.merged):
            length[merged] = length[u] + length[v]
            moved = length[u] + reach[v]
            reach[merged] = max(reach[merged], reach[u], moved)
            reach[u] = max(reach[u], moved)
        return max(reach)

    def merge(self, tokens: list[int]) -> list[int]:
        """``tokens`` with every merge applied, lowest rank first and from the left."""
        rank_of, never = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) != never:
            at = ranks.index(rank)
            tokens[at : at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), never)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of ``symbols``, given out once no later symbol can change them.

        Holds three times the lookahead at most.
        """
        held: list[int] = []
        room = 3 * max(self.lookahead, 64)
        for symbol in symbols:
            held.append(symbol)
            if len(held) == room:
                at = 0
                for token in self.merge(held.copy()):
                    if at + self.lengths[token] > room - self.lookahead:
                        break
                    yield token
                    at += self.lengths[token]
                held = held[at:]
        yield from self.merge(held)


class Encoder:
    """Encodes text as a tokenizer file of word-wise byte-level BPE says, special tokens included."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["model"]["type"] != "BPE":
            raise ValueError("only BPE files that compose characters, join white space and lower-case are supported")
        self.merges = Merges(spec)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _piece(self, piece: str) -> Iterable[int]:
        *data, last = piece.encode("utf-8")
        inner, merges = self.merges.inner, self.merges
        if len(data) < merges.lookahead:
            return merges.merge([*map(inner.__getitem__, data), merges.last[last]])
        return merges.stream(chain(map(inner.__getitem__, data), (merges.last[last],)))

    def chunk(self, data: bytes) -> bytes:
        """The ids of a text without ASCII white space, as little-endian 32-bit integers."""
        text, ids = data.decode("utf-8", "replace"), array("I")
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = part if part.isascii() else unicodedata.normalize("NFC", part)
            # Letter by letter: a word's last sigma has a form of its own only in whole words.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            for piece in self.pieces.findall(part):
                ids.extend(self._piece(piece))
        return ids.tobytes()


class Decoder:
    """Turns ids into text piece by piece; a character whose bytes haven't all come yet waits for the rest.

    With ``surface`` the text reads as written, with a space after each word. Without, tokens keep their
    vocabulary form and one space stands between them, as tokenizer files without a decoder ask for.
    """

    def __init__(self, tokenizer: bytes, surface: bool = False):
        spec = json.loads(tokenizer)
        vocab = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.between = b"" if surface else b" "
        self.forms: list[bytes | None] = [None] * (max(vocab.values()) + 1)
        suffix = spec["model"].get("end_of_word_suffix") or ""
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["id"] for t in spec["added_tokens"]}
        for form, token in vocab.items():
            if surface and token not in special:
                ends = bool(suffix) and form.endswith(suffix)
                form = form.removesuffix(suffix) if ends else form
                self.forms[token] = bytes(values[x] for x in form) + b" " * ends
            else:
                self.forms[token] = form.encode("utf-8")
        self.reset()

    def reset(self) -> None:
        self.state, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: list[int], final: bool = False) -> str:
        """The text that is certain after ``ids``; unknown ids give nothing."""
        known = [self.forms[i] for i in ids if 0 <= i < len(self.forms) and self.forms[i] is not None]
        lead = self.between if self.begun and known else b""
        self.begun = self.begun or bool(known)
        return self.state.decode(lead + self.between.join(known), final)


Batches = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
ENCODED = "doc_id bigint, ids array<int>"
DECODED = f"{ENCODED}, text string"


def _encoding(docs: DataFrame, tokenizer: bytes) -> Batches:
    """Turns batches of ``doc_id, text`` (binary) into ``doc_id, ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    mark = hashlib.sha256(tokenizer).hexdigest()

    def encoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        memo = shared_memo(("bpe", mark), lambda: partial(map, Encoder(shared.value).chunk), limit=3_500_000)
        for part in slices(batch, "text"):
            rows = [b"".join(memo.whole(t.as_py())) for t in part.column("text")]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int64) // 4
            values = pa.array(np.frombuffer(b"".join(rows), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return encoded


def _decoding(docs: DataFrame, tokenizer: bytes, surface: bool, step: int = 1 << 16, most: int = 1 << 22) -> Batches:
    """Adds ``text`` to batches of ``doc_id, ids``: ``step`` ids at a time, in batches of about ``most`` characters."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    built: list[Decoder] = []

    def decoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        decoder = built[0] if built else Decoder(shared.value, surface)
        built[:] = [decoder]
        texts, start, held = [], 0, 0
        for row, found in enumerate(batch.column("ids")):
            ids = found.values
            decoder.reset()
            parts = [decoder.feed(ids[at : at + step].to_pylist()) for at in range(0, len(ids or ()), step)]
            texts.append("".join(parts) + decoder.feed([], final=True))
            held += len(texts[-1])
            if held >= most or row + 1 == batch.num_rows:
                own = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
                texts, start, held = [], row + 1, 0

    return decoded


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def encode_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs``.

    ``tokenizer`` is the content of a tokenizer file. NULL and empty texts have no ids. Repeated rows and
    rows without ``doc_id`` are encoded like any other; further columns are ignored.
    """
    return map_batches(_texts(docs), _encoding(docs, tokenizer), ENCODED)


def decode_documents(encoded: DataFrame, tokenizer: bytes, surface: bool = False) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the decoded ``text``; NULL ids give an empty text."""
    return map_batches(encoded.select("doc_id", "ids"), _decoding(encoded, tokenizer, surface), DECODED)


def encode_and_decode_documents(docs: DataFrame, tokenizer: bytes, surface: bool = False) -> DataFrame:
    """What :func:`decode_documents` gives for the ids of :func:`encode_documents`.

    Both steps run in one Python worker for each task, where chaining the two would hold two at a time.
    """
    encode, decode = _encoding(docs, tokenizer), _decoding(docs, tokenizer, surface)

    def both(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in encode(batch):
            yield from decode(part)

    return map_batches(_texts(docs), both, DECODED)
