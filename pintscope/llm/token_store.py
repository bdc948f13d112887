"""Token ids on disk: one zstandard frame per document, a shared dictionary and an offset index.

A store is a Parquet table of blocks. A block holds the frames of consecutive documents in ``data`` and,
in columns that can be read without it, their ids, the offset of each frame and the hash of the
dictionary. So a short document is read by fetching one block and unpacking one small frame.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.llm.bpe import byte_letters
from pintscope.llm.chunks import shared_memo
from pintscope.llm.common import hash_sample, map_batches, slices, text_hash
from pintscope.session import ship_package

BLOCK_BYTES = 1 << 20
BLOCKS = (
    "shard int, block int, before bigint, first_id bigint, last_id bigint, doc_ids array<bigint>, "
    "offsets array<int>, n_tokens array<int>, width int, dictionary string, data binary"
)


#: A word of Latin letters and the marks after it, both short enough to be remembered.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]{1,50})([!-/:-@\[-`{-~]{0,50})")

#: How a tokenizer file has to prepare text for such a word and its marks to be encoded apart.
STEPS = ["NFC", "Replace", "Lowercase"]
PIECES = [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


def _encodes_words_apart(spec: dict) -> bool:
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    pieces = (spec["pre_tokenizer"] or {}).get("pretokenizers")
    return steps == STEPS and pieces == PIECES and not any(WORD.fullmatch(t["content"]) for t in spec["added_tokens"])


def chunk_encoder(tokenizer: bytes) -> Callable[[list[bytes]], Iterable[bytes]]:
    """Ids of texts without white space, as little-endian 32-bit integers, by the tokenizers library.

    Most texts are a word with or without marks after it. The word goes to the library's model as it is, in
    lower case, because there is nothing else to prepare, and is encoded once for all its spellings.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer.decode("utf-8"))
    library.no_truncation()
    library.no_padding()
    model, letters, apart = library.model, byte_letters(), _encodes_words_apart(json.loads(tokenizer))

    @lru_cache(400_000)
    def word(text: str) -> bytes:
        text = text if text.isascii() else text.encode("utf-8").decode("latin-1").translate(letters)
        return array("I", [token.id for token in model.tokenize(text)]).tobytes()

    def whole(texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    marks = lru_cache(10_000)(lambda text: whole([text])[0])

    def encode(chunks: list[bytes]) -> Iterable[bytes]:
        texts = [c.decode("utf-8", "replace") for c in chunks]
        if not apart:
            return whole(texts)
        hits = map(WORD.fullmatch, texts)
        return [word(hit[1].lower()) + marks(hit[2]) if hit else whole([text])[0] for text, hit in zip(texts, hits)]

    return encode


def train_dictionary(docs: DataFrame, tokenizer: bytes, width: int, samples: int = 512, piece: int = 2048, size: int = 16_384) -> bytes:
    """A dictionary for serialized ids, trained on about ``samples`` pieces of ``piece`` characters.

    The pieces come from documents picked by hash, at a place that the hash gives. It only affects how
    small frames get. Too few samples to train on serve as the dictionary themselves.
    """
    mark = F.xxhash64("text")
    place = F.pmod(mark, F.greatest(F.lit(1), F.char_length("text") - piece)).cast("int") + 1
    rows = hash_sample(docs, samples, "doc_id").select(F.substring("text", place, F.lit(piece)).alias("piece")).where("piece != ''")
    encode = chunk_encoder(tokenizer)
    picked = [row["piece"].encode("utf-8") for row in rows.collect()]
    pieces = [np.frombuffer(b"".join(encode(text.split())), "<u4").astype(f"<u{width}").tobytes() for text in picked]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def write_token_store(docs: DataFrame, path: str, tokenizer: bytes, end_id: int = 1) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes the store to ``path`` by ascending ``doc_id``.

    NULL and empty texts hold just the end id. Rows without ``doc_id`` come first; rows with the same one
    follow each other, ordered by text hash. ``path`` gets the tables ``blocks`` and ``dictionary``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    from tokenizers import Tokenizer

    width = 2 if Tokenizer.from_str(tokenizer.decode("utf-8")).get_vocab_size() <= 1 << 16 else 4
    words = train_dictionary(docs, tokenizer, width)
    name, mark = hashlib.sha256(words).hexdigest(), hashlib.sha256(tokenizer).hexdigest()
    spark.createDataFrame([(name, words)], "dictionary string, content binary").write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer, words))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = shared_memo(("ids", mark), lambda: chunk_encoder(shared.value[0]))
        packer = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(shared.value[1]))
        shard, block, before, end = TaskContext.get().partitionId(), 0, 0, array("I", [end_id]).tobytes()
        ids, counts, frames, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1].tolist()
            values = [shard, block, before, ids[0], ids[-1], ids, offsets, counts, width, name, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for part in (part for batch in batches if batch.num_rows for part in slices(batch, "text")):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                found = np.frombuffer(b"".join(memo.whole(text.as_py())) + end, "<u4")
                ids.append(doc_id)
                counts.append(len(found))
                frames.append(packer.compress(found.astype(f"<u{width}").tobytes()))
                held += len(frames[-1]) + 16
                if held >= BLOCK_BYTES:
                    yield row()
                    block, before = block + 1, before + sum(counts)
                    ids, counts, frames, held = [], [], [], 0
        if ids:
            yield row()

    names = [column.split()[0] for column in BLOCKS.split(", ")]
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    types = [kinds[column.split()[1]] for column in BLOCKS.split(", ")]
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash(docs["text"]).alias("mark"), F.col("text").cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")
    ordered.mapInArrow(pack, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document of a store, or of those in ``doc_ids``.

    ``start`` counts the ids of all documents before it. ``ids`` is binary: little-endian unsigned 32-bit
    integers. With ``doc_ids``, blocks out of their range aren't read and other frames aren't unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    words = {row["dictionary"]: bytes(row["content"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    totals = blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    sums = totals.groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect()  # one row for each written partition
    starts, start = {}, 0
    for row in sums:
        starts[row["shard"]], start = start, start + row["n"]
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where((F.col("last_id") >= min(wanted, default=0)) & (F.col("first_id").isNull() | (F.col("first_id") <= max(wanted, default=-1))))
    shared = spark.sparkContext.broadcast((words, starts))

    def unpack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        contents, first = shared.value
        for one in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            reader = zstandard.ZstdDecompressor(dict_data=_dictionary(contents[one["dictionary"]]))
            at, rows = first[one["shard"]] + one["before"], []
            ends = [*one["offsets"][1:], len(one["data"])]
            for doc_id, begin, end, count in zip(one["doc_ids"], one["offsets"], ends, one["n_tokens"]):
                if wanted is None or doc_id in wanted:
                    ids = np.frombuffer(reader.decompress(one["data"][begin:end]), f"<u{one['width']}").astype("<u4")
                    rows.append((doc_id, at, count, ids.tobytes()))
                at += count
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return map_batches(blocks, unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
