"""SentencePiece encoding and decoding with a BPE vocabulary.

Long documents are encoded by a parallel max-plus scan.  A BPE encoding is the
only sequence of tokens in which merging leaves every neighbouring pair as it
is.  So give a pair weight 0 if it stays and minus infinity if not: the
encoding is the path of greatest weight.  A document is cut into chunks, and
the token borders possible around a cut are its states.  Every chunk yields a
transfer matrix from the states at its start to those at its end; the
matrices combine associatively; the best path fixes one state per cut; then
each chunk is encoded on its own between its two states.

No token holds a blank after another character, so a cut before a blank has one state.
Only stretches without blanks have several.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty, written
from hestia.session import ship_package
from hestia.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 16_384  # characters
CACHE = 300_000  # short words whose tokens are remembered per worker
BLANK = "▁"
# Words with the blanks before them; a line break is in no piece and stands alone.
WORDS = re.compile(r" +[^ \n]*|\n|[^ \n]+")


class PieceEncoder:
    """Encodes parts of texts exactly as the whole text would be."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in pieces):
            raise ValueError("a piece of this vocabulary crosses words or lines")
        self.line_id = self.processor.encode("\n")[-1]
        self.line_break = np.array([self.line_id], dtype=np.int32).tobytes()
        self.known = {"\n": self.line_break}
        self.stays: dict[tuple[int, int], bool] = {}
        self.surface = [p.replace(BLANK, " ") for p in pieces]
        self.raw = [bytes([int(p[1:-1], 16)]) if self.processor.is_byte(i) else b"" if self.processor.is_control(i)
                    else self.surface[i].encode() for i, p in enumerate(pieces)]
        # Characters that a token ends; of a character spelled in bytes, the first byte counts.
        self.width = np.array([(0x80 > b[0] or b[0] >= 0xC0) if self.processor.is_byte(i) else len(self.surface[i])
                               for i, b in enumerate(b or b"\0" for b in self.raw)], dtype=np.int64)
        self.longest = int(self.width.max())

    def tokens(self, part: str) -> bytes:
        """32-bit ids of a part that begins at a token border.

        The line break before each word keeps the library from adding its own
        blank to it.
        """
        words = WORDS.findall(part)
        if len(self.known) >= CACHE:
            self.known = {"\n": self.line_break}
        fresh = [word for word in set(words) if word not in self.known]
        if fresh:
            # One call for all new words, each on a line of its own.
            ids = np.array(self.processor.encode("\n" + "\n".join(fresh)), dtype=np.int32)
            borders = (4 * np.r_[np.flatnonzero(ids == self.line_id), len(ids)]).tolist()
            packed = ids.tobytes()
            self.known.update((word, packed[a + 4:b]) for word, a, b in zip(fresh, borders, borders[1:]))
        packed = b"".join(map(self.known.__getitem__, words))
        for word in fresh:
            if len(word) > 64:  # long strings would fill the memory
                del self.known[word]
        return packed

    def ids(self, part: str) -> np.ndarray:
        return np.frombuffer(self.tokens(part), dtype=np.int32)

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are."""
        if (a, b) not in self.stays:
            if len(self.stays) >= CACHE:
                self.stays.clear()
            alone = self.processor.is_byte(a) or self.processor.is_byte(b)
            self.stays[a, b] = alone or self.ids(self.surface[a] + self.surface[b]).tolist() == [a, b]
        return self.stays[a, b]

    def transfer(self, part: str, starts: list[int], ends: list[int]) -> np.ndarray:
        """First and last token of the encoding from each start to each end: [start, end, 2]."""
        out = np.empty((len(starts), len(ends), 2), dtype=np.int64)
        for i, start in enumerate(starts):
            whole = self.ids(part[start:ends[-1]])
            border = start + np.cumsum(self.width[whole])  # where each token ends
            for j, end in enumerate(ends):
                # All but the last tokens stay if they fit what is encoded again after them.
                k = int(np.searchsorted(border, end - 4 * self.longest, side="right"))
                while k > 0 and (again := self.ids(part[border[k - 1]:end])).size and not self.fits(whole[k - 1], again[0]):
                    k //= 2
                again = self.ids(part[border[k - 1] if k else start:end])
                out[i, j] = (whole[0] if k else again[0]), again[-1]
        return out

    def combine(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-plus product of two transfer matrices, and the middle state of each best path."""
        if len(b) == 1:  # a cut with one state: every path passes it
            return np.stack(np.broadcast_arrays(a[:, :1, 0], b[:1, :, 1]), axis=2), np.zeros((len(a), b.shape[1]), int)
        weight = np.array([[[0.0 if self.fits(int(a[p, q, 1]), int(b[q, r, 0])) else -np.inf for q in range(len(b))]
                            for r in range(b.shape[1])] for p in range(len(a))])
        via = weight.argmax(axis=2)
        p, r = np.indices(via.shape)
        return np.stack([a[p, via, 0], b[via, r, 1]], axis=2), via

    def decode(self, ids) -> str:
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def cuts(text: str, chunk: int, longest: int) -> list[list[int]]:
    """The states of every cut: one before a blank, else every position a token can reach."""
    states = [[0]]
    at = chunk
    while at < len(text) - longest:
        blank = re.compile(r"(?<=[^ ]) ").search(text, at, min(at + chunk, len(text)))
        states.append([blank.start()] if blank else list(range(at, at + longest)))
        at = states[-1][-1] + chunk
    return [*states, [len(text)]]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def scan(matrices: list[np.ndarray], codec: PieceEncoder) -> list[int]:
    """Which state the best path through all chunks takes at the end of each."""
    total, vias = matrices[0], []
    for matrix in matrices[1:]:
        total, via = codec.combine(total, matrix)
        vias.append(via)
    state, path = 0, [0]  # the text has one end
    for via in reversed(vias):
        state = int(via[0, state])
        path.append(state)
    return path[::-1]


CHUNKS = "text_key binary, chunk int, part string, starts array<int>, ends array<int>"


def encode_long(texts: DataFrame, model, chunk: int) -> DataFrame:
    """``text_key, token_ids`` of distinct long texts, each spread over tasks by chunk."""

    def cut(batches):
        codec = encoder(model.value)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                text = " " + text  # SentencePiece begins every text with a blank
                states = cuts(text, chunk, codec.longest)
                for k, (a, b) in enumerate(zip(states, states[1:])):
                    rows.append({"text_key": key, "chunk": k, "part": text[a[0]:b[-1]],
                                 "starts": [x - a[0] for x in a], "ends": [x - a[0] for x in b]})
            yield from pa.Table.from_pylist(rows, schema=pa.schema([
                ("text_key", pa.binary()), ("chunk", pa.int32()), ("part", pa.string()),
                ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])).to_batches()

    def measure(batches):
        codec = encoder(model.value)
        for batch in batches:
            flat = []
            for part, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("part", "starts", "ends"))):
                # Between single states every path passes, whatever the tokens are.
                single = len(starts) == len(ends) == 1
                flat.append([0, 0] if single else codec.transfer(part, starts, ends).ravel().tolist())
            sizes = [len(x) for x in batch.column("ends").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("chunk"), pa.array(sizes, pa.int32()), pa.array(flat, pa.list_(pa.int64()))],
                ["text_key", "chunk", "n_ends", "matrix"])

    def trace(rows: pa.Table) -> pa.Table:
        codec = encoder(model.value)
        rows = rows.sort_by("chunk")
        matrices = [np.array(m).reshape(-1, n, 2) for m, n in zip(rows.column("matrix").to_pylist(), rows.column("n_ends").to_pylist())]
        ends = scan(matrices, codec)
        return pa.table({"text_key": rows.column("text_key"), "chunk": rows.column("chunk"),
                         "start": pa.array([0, *ends[:-1]], pa.int32()), "end": pa.array(ends, pa.int32())})

    def encode(batches):
        codec = encoder(model.value)
        for batch in batches:
            ids = [codec.ids(part) for part in batch.column("part").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("chunk"), pa.array(ids, pa.list_(pa.int32()))], ["text_key", "chunk", "ids"])

    chunks = written(texts.mapInArrow(cut, CHUNKS).repartition("text_key", "chunk"))
    matrices = chunks.mapInArrow(measure, "text_key binary, chunk int, n_ends int, matrix array<bigint>")
    paths = matrices.groupBy("text_key").applyInArrow(trace, "text_key binary, chunk int, start int, end int")
    chosen = chunks.join(paths, ["text_key", "chunk"])
    begin, end = F.get("starts", F.col("start")), F.get("ends", F.col("end"))
    ready = chosen.select("text_key", "chunk", F.substring("part", begin + 1, end - begin).alias("part"))
    done = ready.mapInArrow(encode, "text_key binary, chunk int, ids array<int>")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "ids")))
    return done.groupBy("text_key").agg(F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("token_ids"))


def encode_texts(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id, token_ids`` and ``lossless`` (decoding gives the text back), one row per input row.

    The ids are those that the SentencePiece library gives for the whole text.
    A null or empty text has no tokens; repeated and null ids keep their rows;
    other columns are ignored.  Texts of up to two chunks are encoded where
    they lie; longer ones once per distinct text, chunk by chunk.  Decoding
    turns the character U+2581 into a blank, so texts with it are not lossless.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    is_long = F.char_length("text") > 2 * chunk

    def encode(batches):
        codec = encoder(shared.value)
        for batch in batches:
            ids, good = [], []
            for text in batch.column("text").to_pylist():
                ids.append(codec.ids(" " + text if text else text))
                good.append(codec.decode(ids[-1].tolist()) == text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(good)], ["doc_id", "token_ids", "lossless"])

    short = rows.filter(~is_long).mapInArrow(encode, f"doc_id {id_type}, token_ids array<int>, lossless boolean")
    keyed = rows.filter(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256)))
    encoded = encode_long(keyed.select("text_key", "text").dropDuplicates(["text_key"]), shared, chunk)
    back = decode_tokens(encoded, model).select(
        "text_key", "token_ids", (F.unhex(F.sha2("text", 256)) == F.col("text_key")).alias("lossless"))
    long = keyed.select("doc_id", "text_key").join(back, "text_key").select("doc_id", "token_ids", "lossless")
    return short.union(long)


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``; null ids give an empty text."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def decode(batches):
        codec = encoder(shared.value)
        for batch in batches:
            texts = [codec.decode(ids or ()) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, text string")


def read_model(folder: str | None = None) -> bytes:
    """The vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names; read on the driver alone."""
    return Path(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document."""
    return tokenize(read_table(spark, folder, "documents"))


def tokenize(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, token_ids, lossless`` with the vocabulary in TOKENIZER_DIR."""
    return encode_texts(docs, read_model()).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "lossless")
