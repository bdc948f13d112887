"""Runnable jobs over the corpus tables: each takes a SparkSession and the folder holding the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.llm.bpe import encode_and_decode_documents
from pintscope.llm.centroids import cluster_vectors
from pintscope.llm.common import table
from pintscope.llm.embedding_dedup import link_embeddings
from pintscope.llm.importance import resample
from pintscope.llm.line_dedup import drop_repeated_lines
from pintscope.llm.mixture import allocate
from pintscope.llm.neighbours import nearest_neighbours
from pintscope.llm.page_text import extract_text
from pintscope.llm.secret_scan import LEARNED, RULES, find_secrets
from pintscope.llm.simhash import near_duplicates
from pintscope.llm.token_store import read_token_store, write_token_store
from pintscope.llm.toxicity import TOXIC_FROM, score_severity, train_on_labels
from pintscope.session import new_work_dir


def word_tokenizer(folder: str | None = None) -> bytes:
    """The word-wise BPE tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        return file.read()


def store_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Writes the token store of all documents and reads every document's place and checksum back."""
    path = f"{new_work_dir(spark, 'tokens')}/store"
    write_token_store(table(spark, location, "documents"), path, word_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def scan_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts and digests of the secrets found in every document, with all spans."""
    found = find_secrets(table(spark, location, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    ruled = F.filter("spans", lambda s: s["kind"] != LEARNED)
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in RULES]
    return found.select("doc_id", *counts, F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def encode_and_decode(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    decoded = encode_and_decode_documents(table(spark, location, "documents"), word_tokenizer())
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def _hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def link_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = near_duplicates(table(spark, location, "documents"))
    return found.select("doc_id", _hex64(F.col("fingerprint")).alias("fingerprint"), "component_id")


def link_near_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's number of near duplicates and its group."""
    return link_embeddings(table(spark, location, "embeddings"))


def score_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Every document's expected severity and whether it is toxic, by a model of the labelled ones."""
    docs = table(spark, location, "documents")
    scored = score_severity(docs.select("doc_id", "text"), train_on_labels(docs, table(spark, location, "labels")))
    return scored.select("doc_id", "severity", "toxic_probability", (F.col("toxic_probability") >= TOXIC_FROM).alias("toxic"))


def find_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    rows = table(spark, location, "embeddings")
    return nearest_neighbours(rows.where(F.col("vec_id") % 50 == 0), rows)


def mix_by_weight(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3 takes of every document."""
    plan = allocate(table(spark, location, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def drop_lines(spark: SparkSession, location: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what it keeps."""
    kept = drop_repeated_lines(table(spark, location, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def resample_documents(spark: SparkSession, location: str) -> DataFrame:
    """Draws the tenth of the documents that resembles the benchmark's texts."""
    return resample(table(spark, location, "documents"), table(spark, location, "benchmark"))


def extract_page_text(spark: SparkSession, location: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = extract_text(table(spark, location, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "n_unimportant", "n_named")


def cluster_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's cluster among sixteen, with its distance and the clusters' inertia."""
    return cluster_vectors(table(spark, location, "embeddings"))
