"""Encoding, decoding, the token store and the token totals against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from pintscope.llm import token_store
from pintscope.llm.bpe import Decoder, Encoder, decode_documents, encode_and_decode_documents, encode_documents
from pintscope.llm.chunks import ChunkMemo
from pintscope.llm.token_rollup import TokenRollup
from pintscope.llm.token_store import read_token_store, write_token_store
from pintscope.session import new_work_dir


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer.decode())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library_on_random_text(tokenizer, library):
    encoder, rng = Encoder(tokenizer), random.Random(4)
    memo = ChunkMemo(lambda chunks: map(encoder.chunk, chunks), limit=500)
    letters = "aeionrst'’.,-0x½éßΣİſ́ \x1c \n中<|endoftext|>"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(40)))
        got = np.frombuffer(b"".join(memo.whole(text.encode())), np.uint32).tolist()
        assert got == ids_of(library, text), ascii(text)


def test_chunk_encoder_equals_library_on_random_text(tokenizer, library):
    encode, rng = token_store.chunk_encoder(tokenizer), random.Random(6)
    letters = "aeionrstAEHÄÉß×÷'’.,!-0x½ΣİſµŸ̱́中"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))) for _ in range(20_000)]
    texts += ["<|endoftext|>", "a<|endoftext|>.", "<|ENDOFTEXT|>", "it's", "'s", "ÀÖØÞàöøþÿ!?", "H̱", "a'", "a'.s"]
    for text, ids in zip(texts, encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == ids_of(library, text), ascii(text)


def test_a_word_is_encoded_once_for_all_its_spellings(tokenizer, library, monkeypatch):
    computed = []

    def recorded(size):
        return lambda function: lru_cache(size)(lambda text: computed.append(text) or function(text))

    monkeypatch.setattr(token_store, "lru_cache", recorded, raising=False)
    spellings = ["größe", "Größe", "GRÖSSE", "größe,", "Größe.", "größe!!"]
    found = token_store.chunk_encoder(tokenizer)([t.encode() for t in spellings])
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in found] == [ids_of(library, t) for t in spellings]
    assert sorted(computed) == sorted(["größe", "grösse", "", ",", ".", "!!"])


def test_long_words_stream_with_bounded_lookahead(tokenizer, library):
    encoder, rng = Encoder(tokenizer), random.Random(5)
    assert 17 < encoder.merges.lookahead < 1000
    for letters in ("aeionrst", "ab", "e", "estinghran"):
        word = "".join(rng.choice(letters) for _ in range(5000))
        assert np.frombuffer(encoder.chunk(word.encode()), np.uint32).tolist() == ids_of(library, word)


def test_decoder_holds_back_incomplete_characters(tokenizer, library):
    text = "größe 中文 naïve 😀"
    surface, joined = Decoder(tokenizer, surface=True), Decoder(tokenizer)
    ids = ids_of(library, text)
    assert "".join(surface.feed([i]) for i in ids).split() == text.split()
    assert "".join(joined.feed([i]) for i in ids) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_of_odd_rows(make_docs, odd_texts, tokenizer, library):
    docs = make_docs(odd_texts)
    rows = decode_documents(encode_documents(docs, tokenizer), tokenizer).collect()
    want = sorted(str((i, ids_of(library, t), library.decode(ids_of(library, t), skip_special_tokens=False))) for i, t in odd_texts)
    assert sorted(str((r["doc_id"], r["ids"], r["text"])) for r in rows) == want
    rows = encode_and_decode_documents(docs, tokenizer).collect()
    assert sorted(str((r["doc_id"], r["ids"], r["text"])) for r in rows) == want
    assert encode_documents(make_docs([]), tokenizer).count() == 0


def test_token_store_round_trip(spark, make_docs, odd_texts, tokenizer, library):
    path = f"{new_work_dir(spark, 'test')}/store"
    write_token_store(make_docs(odd_texts), path, tokenizer)
    rows = sorted(read_token_store(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3, 7, 9, 9, 9, 12]
    start = 0
    for row in rows:
        assert row["start"] == start and len(row["ids"]) == 4 * row["n_tokens"]
        start += row["n_tokens"]
    want = sorted(zlib.crc32(np.array(ids_of(library, t) + [1], "<u4").tobytes()) for _, t in odd_texts)
    assert sorted(zlib.crc32(bytes(r["ids"])) for r in rows) == want
    some = read_token_store(spark, path, [12, 1, 99]).collect()
    assert sorted((r["doc_id"], r["start"]) for r in some) == [(r["doc_id"], r["start"]) for r in rows if r["doc_id"] in (1, 12)]


def test_token_store_of_an_empty_table(spark, make_docs, tokenizer):
    path = f"{new_work_dir(spark, 'test')}/store"
    write_token_store(make_docs([]), path, tokenizer)
    assert read_token_store(spark, path).count() == 0


def test_token_totals_follow_signed_changes(spark, tokenizer, library):
    side = "struct<source:string,lang:string,text:string>"
    frame = lambda rows: spark.createDataFrame(rows, f"doc_id bigint, old {side}, new {side}")
    first = [(1, None, ("a", "en", "one two three")), (2, None, ("a", "en", None)), (3, None, (None, "de", "vier")), (4, None, ("b", "en", "gone"))]
    second = [(1, ("a", "en", "one two three"), ("b", "en", "one two")), (4, ("b", "en", "gone"), None)]
    rollup = TokenRollup(spark, f"{new_work_dir(spark, 'test')}/totals")
    assert rollup.totals().count() == 0
    assert rollup.commit("1", frame(first), tokenizer, "v1")
    assert rollup.commit("2", frame(second), tokenizer, "v1")
    assert not rollup.commit("1", frame(first), tokenizer, "v1")
    assert rollup.commit("3", frame([]), tokenizer, "v1")
    count = lambda text: len(ids_of(library, text))
    want = {("a", "en", "v1", 1, 0), (None, "de", "v1", 1, count("vier")), ("b", "en", "v1", 1, count("one two"))}
    assert {tuple(r) for r in rollup.totals().collect()} == want
    rollup.compact()
    assert {tuple(r) for r in rollup.totals().collect()} == want
    # A later session goes on from the compacted totals and still knows the batches in them.
    rollup = TokenRollup(spark, rollup.root)
    assert not rollup.commit("2", frame(second), tokenizer, "v1")
    assert rollup.commit("4", frame([(1, ("b", "en", "one two"), None)]), tokenizer, "v1")
    rollup.compact()
    assert {tuple(r) for r in rollup.totals().collect()} == {row for row in want if row[0] != "b"}
