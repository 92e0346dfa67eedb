"""Token ids in compressed binary blocks that many tasks can read at once.

Ids are coded with a static range asymmetric numeral system (rANS): a state x
takes up an id of frequency f by x -> (x // f) * 2^BITS + x % f + begin.  One
frequency table, counted over the whole corpus, serves every block.  A block
holds whole documents and needs nothing of the others.  Its ids are dealt over
interleaved lanes, each with a state of its own, so one array operation codes
an id of every lane.  Checkpoints keep the states after every ``SECTION``
steps: reading may begin at any of them, and each section has a checksum.

A stored corpus is a folder of two Parquet tables: ``frequencies`` and ``blocks``.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache
from pathlib import Path
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.llm.common import BYTE_LETTERS, text_or_empty, written
from hestia.session import fresh_dir, ship_package
from hestia.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2  # closes every document
CACHE = 300_000  # words whose ids are remembered per worker
LATIN = "\u024F"  # the last Latin letter that every Unicode version treats alike
BITS = 20  # frequencies add up to 2^BITS
LOW = 1 << 31  # states stay between this and 2^63
LANES = 1024
SECTION = 256  # steps between checkpoints
BLOCK = 1 << 20  # a block ends with the document that reaches so many ids


class KnownWords(dict):
    """Packed ids of short words, worked out when a word is first met."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= CACHE:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word, for lower-case vocabularies that drop white space."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.merge = self.tokenizer.model.tokenize
        # Two bytes an id are enough for most vocabularies.
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.marks = lru_cache(maxsize=4096)(self._encode)
        self.known = KnownWords(self.word)
        if self._encode("A b,\nç") != self.ids("a b, ç"):
            raise ValueError("this vocabulary does not drop white space and case")

    def _encode(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of one word.

        The library takes letters and the marks after them apart before it merges.  For words of
        Latin letters that is done here, which saves most of its time.
        """
        stem = word.rstrip(punctuation)
        if not stem.isalpha() or max(stem) > LATIN:
            return self._encode(word)
        ids = None
        if stem.isascii():
            plain = stem.lower()
            ids = self.known.get(plain)
        else:
            plain = normalize("NFC", stem).lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        if ids is None:
            ids = array(self.kind, [token.id for token in self.merge(plain)]).tobytes()
        return ids + self.marks(word[len(stem):]) if len(stem) < len(word) else ids

    def ids(self, text: str) -> bytes:
        """Packed ids, those that the library gives for the whole text."""
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


class Codes:
    """The share of the state space that belongs to each id."""

    def __init__(self, counts: np.ndarray):
        seen = counts > 0
        room = (1 << BITS) - int(seen.sum())
        if room < 0:
            raise ValueError(f"more than {1 << BITS} different ids")
        share = np.zeros(len(counts), np.uint64)
        if seen.any():
            share[seen] = 1 + np.floor(counts[seen] / counts.sum() * room).astype(np.uint64)
            share[counts.argmax()] += np.uint64((1 << BITS) - int(share.sum()))
        self.share = share
        self.begin = np.cumsum(share) - share
        self.owner = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))


def encode_block(ids: np.ndarray, codes: Codes) -> dict:
    """The coded ids, with the state of every lane, the place in the words and the checksum of every section."""
    lanes = min(LANES, max(1, len(ids) // 64))
    share, begin = codes.share[ids], codes.begin[ids]
    full = share << np.uint64(63 - BITS)
    state = np.full(lanes, LOW, np.uint64)
    words, states, places, size = [], [], [], 0
    for step in range(-(-len(ids) // lanes) - 1, -1, -1):
        part = slice(step * lanes, (step + 1) * lanes)
        f = share[part]
        x = state[:len(f)]
        over = x >= full[part]
        words.append((x[over] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        size += len(words[-1])
        x = np.where(over, x >> np.uint64(32), x)
        times = x // f
        state[:len(f)] = (times << np.uint64(BITS)) + (x - times * f) + begin[part]
        if step % SECTION == 0:
            states.append(state.copy())
            places.append(size)
    checks = [zlib.crc32(ids[i:i + lanes * SECTION].astype("<u4").tobytes()) for i in range(0, len(ids), lanes * SECTION)]
    return {"lanes": lanes, "words": np.concatenate([np.empty(0, "<u4"), *reversed(words)]).tobytes(),
            "states": b"".join(s.astype("<u8").tobytes() for s in reversed(states)),
            "places": [size - p for p in reversed(places)], "checks": checks}


def decode_block(block: dict, n_ids: int, codes: Codes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` to ``last`` (exclusive), read from the checkpoint before ``first``."""
    last = n_ids if last is None else min(last, n_ids)
    lanes = block["lanes"]
    words = np.frombuffer(block["words"], "<u4").astype(np.uint64)
    states = np.frombuffer(block["states"], "<u8").reshape(-1, lanes)
    out = []
    for section in range(first // (lanes * SECTION), -(-last // (lanes * SECTION))):
        state, at = states[section].astype(np.uint64), block["places"][section]
        origin = section * lanes * SECTION
        ids = np.empty(min(lanes * SECTION, n_ids - origin), np.uint32)
        for begin in range(0, len(ids), lanes):
            x = state[:len(ids) - begin]
            slot = x & np.uint64((1 << BITS) - 1)
            found = codes.owner[slot]
            x = codes.share[found] * (x >> np.uint64(BITS)) + slot - codes.begin[found]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
            ids[begin:begin + lanes] = found
        if zlib.crc32(ids.astype("<u4").tobytes()) != block["checks"][section]:
            raise ValueError("a block of token ids is damaged")
        out.append(ids[max(0, first - origin):last - origin])
    return np.concatenate(out) if out else np.empty(0, np.uint32)


BLOCKS = ("part int, first bigint, n_ids bigint, doc_ids array<{id}>, sizes array<int>, "
          "lanes int, words binary, states binary, places array<int>, checks array<bigint>")


def encode_documents(docs: DataFrame, vocabulary: bytes, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids`` (packed, ``width`` bytes each) of every row, closed by ``end_id``; a null text counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        codec = word_encoder(shared.value)
        end = array(codec.kind, [end_id]).tobytes()
        for batch in batches:
            ids = [codec.ids(text) + end for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(end)] * len(ids), pa.int32()), pa.array(ids, pa.binary())], ["doc_id", "width", "ids"])

    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, width int, ids binary")


def write_tokens(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = END_ID) -> None:
    """Store the ids of all documents in ascending order of ``doc_id`` under ``path``.

    Null ids come first; rows that share an id all stay; other columns are
    ignored.  An empty table gives a stored corpus without blocks.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    order = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    packed = written(encode_documents(order, vocabulary, end_id).withColumn("part", F.spark_partition_id()))

    counts = packed.mapInArrow(_count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/frequencies")
    codes = spark.sparkContext.broadcast(read_codes(spark, path))

    def pack(batches):
        held, size, first, part = [], 0, 0, None
        for batch in batches:
            for doc_id, width, ids, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "width", "ids", "part"))):
                held.append((doc_id, np.frombuffer(ids, f"<u{width}")))
                size += len(held[-1][1])
                if size >= BLOCK:
                    yield _block(held, part, first, codes.value, batch.schema.field("doc_id").type)
                    held, size, first = [], 0, first + size
        if held:
            yield _block(held, part, first, codes.value, batch.schema.field("doc_id").type)

    packed.mapInArrow(pack, BLOCKS.format(id=id_type)).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for width, ids in zip(batch.column("width").to_pylist(), batch.column("ids").to_pylist()):
            found = np.bincount(np.frombuffer(ids, f"<u{width}"), minlength=len(total))
            found[:len(total)] += total
            total = found
    token = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "n"])


def _block(held: list, part: int, first: int, codes: Codes, id_type: pa.DataType) -> pa.RecordBatch:
    ids = np.concatenate([ids for _, ids in held]).astype(np.uint32)
    row = {"part": part, "first": first, "n_ids": len(ids), "doc_ids": [doc_id for doc_id, _ in held],
           "sizes": [len(ids) for _, ids in held], **encode_block(ids, codes)}
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()),
             pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def read_codes(spark: SparkSession, path: str) -> Codes:
    """The frequency table of a stored corpus: at most one number per entry of the vocabulary."""
    found = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(found["token"].max()) + 1 if len(found) else 0, np.int64)
    counts[found["token"]] = found["n"]
    return Codes(counts)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the number of ids in the corpus before them."""
    blocks = spark.read.parquet(f"{path}/blocks")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("_before"))
    return blocks.join(parts, "part").withColumn("start", F.col("first") + F.col("_before")).drop("_before", "part", "first")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` (packed 32-bit) of every stored document; ``start`` counts the ids before it."""
    ship_package(spark)
    codes = spark.sparkContext.broadcast(read_codes(spark, path))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row, row["n_ids"], codes.value)
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                packed = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(row["start"] + ends - sizes),
                     pa.array(sizes), packed], ["doc_id", "start", "n_tokens", "ids"])

    blocks = _placed_blocks(spark, path)
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(unpack, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def read_span(spark: SparkSession, path: str, first: int, last: int) -> np.ndarray:
    """The ids at places ``first`` to ``last`` (exclusive) of the corpus.  Only the blocks and sections around them are decoded."""
    codes = read_codes(spark, path)
    near = _placed_blocks(spark, path).filter((F.col("start") < last) & (F.col("start") + F.col("n_ids") > first)).orderBy("start")
    parts = [decode_block(row.asDict(), row["n_ids"], codes, max(0, first - row["start"]), last - row["start"]) for row in near.toLocalIterator()]
    return np.concatenate([np.empty(0, np.uint32), *parts])


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names; read on the driver alone."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes()


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of every document, read them back, and return each one's place, length and checksum."""
    path = fresh_dir(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), read_vocabulary(), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
