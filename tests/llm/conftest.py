"""Small made-up document tables with odd rows."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, `row` string, shards int, kept_id bigint"


@pytest.fixture(scope="session")
def tokenizer() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text[, source]) tuples, with extra columns whose names operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "x", 1, 2) for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    long = "heron " * 40_000 + "x" * 3000
    return [(7, None), (3, ""), (3, " \t\n "), (None, "No id here, just words"), (9, "Same row"), (9, "Same row"), (9, "other text"), (12, long), (1, "Größe Σίσυφος İx 12½ é <|endoftext|>!")]
