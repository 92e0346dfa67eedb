"""Alignment of two tokenizers' tokens over the same texts.

Both encode the same bytes.  Where a token of each ends, the text is cut; the
tokens between two cuts form a group, and every pair across a group is linked.

A part of a text knows its inner groups, but not how its first and last tokens
go on.  So it is a fragment: an open head up to its first cut, closed groups,
and an open tail after its last cut.  Joining two fragments closes one group,
from the tail of the left and the head of the right.  This is associative, so
long documents are cut at any byte, and Spark joins the fragments as a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty, written
from hestia.session import ship_package
from hestia.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
CHUNK = 32_768  # bytes of a fragment; texts of more than two are spread over tasks
FAN = 8  # fragments joined by one task at a time
CACHE = 75_000  # words in each of two generations whose groups are remembered per worker
FREQUENT = 2_000_000  # most linked id pairs that every task gets; the others are joined
# No token of either vocabulary crosses the border before a single blank between two words.
UNIT = re.compile(r"(?: ?\S+|\s+\S*)(?:(?! \S)\s+\S*)*")


class Groups(NamedTuple):
    """Closed groups: as text, how many tokens and groups, and the linked id pairs as packed numbers."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: bytes = b""


class Fragment(NamedTuple):
    """``head`` and ``tail`` are (first, second tokenizer's) ids; without a cut all tokens are in the head."""

    head: tuple[list[int], list[int]] = ([], [])
    cut: bool = False
    groups: Groups = Groups()
    tail: tuple[list[int], list[int]] = ([], [])


class PairNames(dict):
    """The text of groups of one token each, by link."""

    def __init__(self, names: list[str], n_b: int):
        super().__init__()
        self.names, self.n_b = names, n_b

    def __missing__(self, link: int) -> str:
        text = f"{self.names[link // self.n_b]}|{self.names[link % self.n_b]}"
        if len(self) < CACHE:
            self[link] = text
        return text


def add_up(parts: list[Groups]) -> Groups:
    text, n_a, n_b, n_groups, links = zip(*parts) if parts else ((),) * 5
    return Groups(";".join(filter(None, text)), sum(n_a), sum(n_b), sum(n_groups), b"".join(links))


class Aligner:
    """Tokenizes words with both vocabularies and groups their tokens."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_vocabulary.decode())
        self.first.encode_special_tokens = True
        entries = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.n_b = self.second.vocab_size()
        pieces = [self.second.id_to_piece(i) for i in range(self.n_b)]
        self.raw_b = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # The first vocabulary writes every byte as one letter.
        self.size_a, self.size_b = (np.array([len(x) for x in entry]) for entry in (entries, self.raw_b))
        self.names = list(map(str, range(max(len(entries), self.n_b))))
        self.pairs = PairNames(self.names, self.n_b)
        self.known: dict[str, Groups | None] = {}
        self.older: dict[str, Groups | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers for whole words; None if one changes their bytes."""
        a = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.second.encode(text[1:])  # this library adds the blank
        raw = text.encode()
        if b"".join(map(self.raw_b.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends = np.cumsum(self.size_a[a])  # a byte-level vocabulary keeps all bytes
        return (a, a_ends, b, np.cumsum(self.size_b[b])) if a_ends[-1] == len(raw) else None

    def close(self, groups: list[tuple[list[int], list[int]]]) -> Groups:
        text = ";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups])
        links = array("I", [x * self.n_b + y for a, b in groups for x in a for y in b])
        return Groups(text, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.tobytes())

    def part(self, unit: str, begin: int, end: int) -> Fragment | None:
        """The fragment of the tokens that end after byte ``begin`` and up to byte ``end`` of a word."""
        if (found := self.tokens(unit)) is None:
            return None
        a, a_ends, b, b_ends = (x.tolist() for x in found)
        i, j = bisect_right(a_ends, begin), bisect_right(b_ends, begin)
        groups = []
        for border in sorted(set(a_ends[i:]).intersection(b_ends[j:])):
            if border <= end:
                p, q = bisect_right(a_ends, border), bisect_right(b_ends, border)
                groups.append((a[i:p], b[j:q]))
                i, j = p, q
        rest = a[i:bisect_right(a_ends, end)], b[j:bisect_right(b_ends, end)]
        return Fragment(groups[0], True, self.close(groups[1:]), rest) if groups else Fragment(rest)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        both = lambda x, y: (x[0] + y[0], x[1] + y[1])
        if not left.cut:
            return right._replace(head=both(left.head, right.head))
        if not right.cut:
            return left._replace(tail=both(left.tail, right.head))
        return Fragment(left.head, True, add_up([left.groups, self.close([both(left.tail, right.head)]), right.groups]), right.tail)

    def finish(self, whole: Fragment) -> Groups:
        """The groups of a whole text: its begin and its end are cuts."""
        return add_up([self.close([whole.head]), whole.groups]) if whole.cut else Groups()

    def learn(self, units: list[str]) -> dict[str, Groups | None]:
        """The groups of whole words.  Those that may stand side by side are encoded in one go."""
        joined, apart = [], []
        for unit in units:
            (apart if unit[-1].isspace() or unit[0] != " " or unit[1].isspace() else joined).append(unit)
        out = {}
        for some in ([joined] if joined else []) + [[unit] for unit in apart]:
            out |= self._learn(some)
        return out

    def _learn(self, units: list[str]) -> dict[str, Groups | None]:
        if (found := self.tokens("".join(units))) is None:
            if len(units) == 1:
                return {units[0]: None}
            half = len(units) // 2
            return self._learn(units[:half]) | self._learn(units[half:])
        a, a_ends, b, b_ends = found
        borders = np.intersect1d(a_ends, b_ends, assume_unique=True)
        p, q = np.searchsorted(a_ends, borders) + 1, np.searchsorted(b_ends, borders) + 1  # tokens up to each border
        n_a, n_b = np.diff(p, prepend=0), np.diff(q, prepend=0)
        size = n_a * n_b
        done = np.cumsum(size)
        k = np.arange(done[-1]) - np.repeat(done - size, size)
        width = np.repeat(n_b, size)
        links = a[np.repeat(p - n_a, size) + k // width] * self.n_b + b[np.repeat(q - n_b, size) + k % width]
        packed = links.astype("<u4").tobytes()
        text = list(map(self.pairs.__getitem__, links[done - 1].tolist()))
        wide = np.flatnonzero(size > 1)
        of = lambda ids, i, j: ",".join([self.names[x] for x in ids[i:j]])
        all_a, all_b = a.tolist(), b.tolist()
        for g, i, j, k, m in zip(*(x.tolist() for x in (wide, (p - n_a)[wide], p[wide], (q - n_b)[wide], q[wide]))):
            text[g] = f"{of(all_a, i, j)}|{of(all_b, k, m)}"
        last = np.searchsorted(borders, np.cumsum([len(unit.encode()) for unit in units]))  # last group of every word
        stops = [(last + 1).tolist(), p[last].tolist(), q[last].tolist(), (4 * done[last]).tolist()]
        starts = [[0, *stop[:-1]] for stop in stops]
        return {unit: Groups(";".join(text[g:h]), j - i, m - l, h - g, packed[y:z])
                for unit, g, h, i, j, l, m, y, z in zip(units, *(x for pair in zip(starts, stops) for x in pair))}

    def units(self, units: list[str]) -> list[Groups | None]:
        known, older = self.known, self.older
        fresh = [unit for unit in set(units) if unit not in known]
        known.update((unit, older[unit]) for unit in fresh if unit in older)
        fresh = [unit for unit in fresh if unit not in older]
        known.update(self.learn(fresh))
        found = [known[unit] for unit in units]
        for unit in fresh:
            if len(unit) > 64:
                del known[unit]
        if len(known) > CACHE:  # words in use move on to the next generation
            self.known, self.older = {}, known
        return found

    def text(self, text: str) -> Groups:
        """The groups of a text; none if it is empty or a tokenizer changes its bytes."""
        found = self.units(UNIT.findall(" " + text)) if text else []
        return Groups() if None in found else add_up(found)

    def range(self, part: str, begin: int, end: int) -> Fragment | None:
        """The fragment of bytes ``begin`` to ``end`` of whole words; the first and the last may lie across them."""
        units = UNIT.findall(part)
        ends = np.cumsum([len(unit.encode()) for unit in units])
        i, j = int(np.searchsorted(ends, begin, side="right")), int(np.searchsorted(ends, end, side="right"))
        if i < j and begin > (ends[i - 1] if i else 0):  # begins inside a word
            first, i = [i], i + 1
        elif i == j and j < len(units):  # lies inside a word
            first, j = [i], len(units)
            i = j
        else:
            first = []
        at = lambda k: int(ends[k - 1]) if k else 0
        across = lambda k: self.part(units[k], begin - at(k), end - at(k))
        inner = self.units(units[i:j])
        edges = [across(k) for k in first] + [across(k) for k in ([j] if j < len(units) and end > at(j) else [])]
        if None in inner or None in edges:
            return None
        out = self._whole(edges[0] if first else Fragment(), inner)
        return self.join(out, edges[-1]) if len(edges) > len(first) else out

    def _whole(self, before: Fragment, inner: list[Groups]) -> Fragment:
        """``before`` followed by whole words; only the first group can belong to an open tail."""
        if not inner:
            return before
        groups = add_up(inner)
        first, _, rest = groups.text.partition(";")
        head = tuple([int(x) for x in side.split(",")] for side in first.split("|"))
        n = len(head[0]) * len(head[1])
        rest = Groups(rest, groups.n_a - len(head[0]), groups.n_b - len(head[1]), groups.n_groups - 1, groups.links[4 * n:])
        return self.join(before, Fragment(head, True, rest))


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_vocabulary, piece_model)


def byte_ranges(text: str, chunk: int) -> list[tuple[str, int, int]]:
    """The text in ranges of about ``chunk`` bytes, each as (whole words around it, begin, end)."""
    units = UNIT.findall(text)
    ends = np.cumsum([len(unit.encode()) for unit in units])
    cuts = np.arange(chunk, ends[-1], chunk)
    over = np.searchsorted(ends, cuts)
    # A very long word is not handed to two tasks.
    cuts = np.unique(np.r_[0, np.where(np.diff(np.r_[0, ends])[over] > chunk // 2, ends[over], cuts), ends[-1]])
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        i, j = int(np.searchsorted(ends, a, side="right")), int(np.searchsorted(ends, b)) + 1
        origin = int(ends[i - 1]) if i else 0
        out.append(("".join(units[i:j]), a - origin, b - origin))
    return out


# What is kept of a text: its sizes, a digest of its groups, each linked pair once, and how often it is linked.
ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary, times binary")
FRAGMENT = ("text_key binary, chunk bigint, sound boolean, head_a array<int>, head_b array<int>, cut boolean, groups string, "
            "n_a bigint, n_b bigint, n_groups bigint, links binary, tail_a array<int>, tail_b array<int>")


def _aligned(found: Iterable[Groups]) -> list[pa.Array]:
    rows = []
    for g in found:
        links, times = np.unique(np.frombuffer(g.links, "<u4"), return_counts=True)
        width = 1 if times.max(initial=0) < 256 else 4
        rows.append((g.n_a, g.n_b, g.n_groups, len(g.links) // 4, hashlib.sha256(g.text.encode()).hexdigest() if g.n_groups else "",
                     links.tobytes(), times.astype(f"<u{width}").tobytes()))
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
    return [pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 7, kinds)]


ALIGNED_NAMES = [field.split()[0] for field in ALIGNED.split(", ")]
FRAGMENT_NAMES = [field.split()[0] for field in FRAGMENT.split(", ")]


def _fragment_row(key: bytes, chunk: int, f: Fragment | None) -> tuple:
    sound, f = f is not None, f or Fragment()
    return key, chunk, sound, *f.head, f.cut, *f.groups, *f.tail


def _fragment_table(rows: list[tuple]) -> pa.Table:
    ids = pa.list_(pa.int32())
    kinds = [pa.binary(), pa.int64(), pa.bool_(), ids, ids, pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), ids, ids]
    return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*rows)) or [()] * 13, kinds)], FRAGMENT_NAMES)


def align_long(texts: DataFrame, models, chunk: int) -> DataFrame:
    """``text_key`` and the alignment of distinct long texts, each spread over tasks by byte range."""

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()):
                parts, begins, ends = zip(*byte_ranges(" " + text, chunk))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(parts), pa.binary()), pa.array(range(len(parts)), pa.int64()), pa.array(parts), pa.array(begins), pa.array(ends)],
                    ["text_key", "chunk", "part", "begin", "end"])

    def measure(batches):
        codec = aligner(*models.value)
        for batch in batches:
            rows = [_fragment_row(r["text_key"], r["chunk"], codec.range(r["part"], r["begin"], r["end"])) for r in batch.to_pylist()]
            yield from _fragment_table(rows).to_batches()

    def combine(table: pa.Table) -> pa.Table:
        codec = aligner(*models.value)
        rows = table.sort_by("chunk").to_pylist()
        whole = Fragment()
        for r in rows:
            groups = Groups(r["groups"], r["n_a"], r["n_b"], r["n_groups"], r["links"])
            whole = codec.join(whole, Fragment((r["head_a"], r["head_b"]), r["cut"], groups, (r["tail_a"], r["tail_b"])))
        return _fragment_table([_fragment_row(rows[0]["text_key"], rows[0]["chunk"] // FAN, whole if all(r["sound"] for r in rows) else None)])

    def finish(batches):
        codec = aligner(*models.value)
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                groups = Groups(r["groups"], r["n_a"], r["n_b"], r["n_groups"], r["links"])
                found.append(codec.finish(Fragment((r["head_a"], r["head_b"]), r["cut"], groups)) if r["sound"] else Groups())
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), *_aligned(found)], ["text_key", *ALIGNED_NAMES])

    chunks = texts.mapInArrow(cut, "text_key binary, chunk bigint, part string, begin bigint, end bigint")
    level = written(chunks.repartition("text_key", "chunk").mapInArrow(measure, FRAGMENT))
    most = (level.agg(F.max("chunk")).first()[0] or 0) + 1
    while most > 1:
        level = level.groupBy("text_key", F.floor(F.col("chunk") / FAN)).applyInArrow(combine, FRAGMENT)
        most = -(-most // FAN)
    return level.mapInArrow(finish, f"text_key binary, {ALIGNED}")


def align_texts(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and the alignment (``ALIGNED``) of every row.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no
    tokens.  Repeated and null ids keep their rows; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    models = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.octet_length("text") > 2 * chunk

    def align(batches):
        codec = aligner(*models.value)
        for batch in batches:
            found = (codec.text(text.as_py()) for text in batch.column("text"))  # one text at a time; only digests are kept
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_aligned(found)], ["doc_id", *ALIGNED_NAMES])

    short = rows.filter(~is_long).mapInArrow(align, f"doc_id {id_type}, {ALIGNED}")
    keyed = rows.filter(is_long).withColumn("text_key", F.unhex(F.sha2("text", 256)))
    long = align_long(keyed.select("text_key", "text").dropDuplicates(["text_key"]), models, chunk)
    return short.union(keyed.select("doc_id", "text_key").join(long, "text_key").drop("text_key"))


def link_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """``link, n, best``: how many rows link each id pair, and whether no other pair of its first id is linked in more."""

    def count(batches):
        held, size = [], 0
        for batch in batches:
            held += [np.frombuffer(links, "<u4") for links in batch.column("links").to_pylist()]
            size += sum(map(len, held[-batch.num_rows:])) if batch.num_rows else 0
            if size > 8_000_000:
                yield _link_batch(held)
                held, size = [], 0
        yield _link_batch(held)

    counts = aligned.select("links").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n"))
    counts = written(counts.withColumn("a", F.floor(F.col("link") / n_b)))
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("_most")), "a").select("link", "n", (F.col("n") == F.col("_most")).alias("best"))


def _link_batch(held: list[np.ndarray]) -> pa.RecordBatch:
    link, n = np.unique(np.concatenate([np.empty(0, "<u4"), *held]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(link.astype(np.int64)), pa.array(n)], ["link", "n"])


def _links_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, pair and multiplicity of every link in a batch."""
    links = [np.frombuffer(x, "<u4") for x in batch.column("links").to_pylist()]
    times = [np.frombuffer(x, f"<u{len(x) // max(1, len(of))}") if len(of) else np.empty(0, np.uint8)
             for x, of in zip(batch.column("times").to_pylist(), links)]
    row = np.repeat(np.arange(len(links)), [len(x) for x in links])
    return row, np.concatenate([np.empty(0, "<u4"), *links]), np.concatenate([np.empty(0, np.int64), *times]).astype(np.int64)


def rate_links(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, chunk: int = CHUNK, frequent: int = FREQUENT) -> DataFrame:
    """The alignment of every row, with its links rated by how many rows of the corpus share them.

    ``count_sum`` adds up those numbers over all links of the row; ``n_best``
    counts links that are the most shared of their first tokenizer's id.
    """
    spark = docs.sparkSession
    aligned = written(align_texts(docs, byte_vocabulary, piece_model, chunk).withColumn("row", F.monotonically_increasing_id()))
    n_b = sentencepiece.SentencePieceProcessor(model_proto=piece_model).vocab_size()
    counts = written(link_counts(aligned, n_b))
    # The most shared pairs, up to a fixed number, go to every task.  The others are in few rows each, so a join is even.
    sizes = {r["bits"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("bits")).count().collect()}
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for bits, n in sizes.items() if bits >= least - 1) <= frequent:
        least -= 1
    common = counts.filter(F.col("n") >= 2 ** least).toArrow().sort_by("link")
    table = spark.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("link", "n", "best")))

    def rate(batches):
        link, n, best = table.value
        for batch in batches:
            row, of, times = _links_of(batch)
            at = np.minimum(np.searchsorted(link, of), max(0, len(link) - 1))
            known = link[at] == of if len(link) else np.zeros(len(of), bool)
            row, at, times = row[known], at[known], times[known]
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            total, good = (np.diff(np.r_[0, np.cumsum(x)][ends]) for x in (times * n[at], times * best[at]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(good), pa.array(total)], [*kept, "n_best", "count_sum"])

    def list_rare(batches):
        link = table.value[0]
        for batch in batches:
            row, of, times = _links_of(batch)
            rare = ~np.isin(of, link)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(row[rare])), pa.array(of[rare].astype(np.int64)), pa.array(times[rare])],
                                             ["row", "link", "times"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    fields = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    rated = aligned.mapInArrow(rate, f"{fields}, n_best bigint, count_sum bigint")
    if least > 0:
        rare = aligned.select("row", "links", "times").mapInArrow(list_rare, "row bigint, link bigint, times bigint")
        more = rare.join(counts.filter(F.col("n") < 2 ** least), "link").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_good"), F.sum(F.col("times") * F.col("n")).alias("_total"))
        rated = rated.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("_good", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_total", F.lit(0))})
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_vocabularies(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files, from ``folder`` or the one that TOKENIZER_DIR names; read on the driver alone."""
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    return (root / BYTE_FILE).read_bytes(), (root / PIECE_FILE).read_bytes()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups shared by both tokenizers in every document, and how common their links are."""
    return rate_links(read_table(spark, folder, "documents"), *read_vocabularies())
