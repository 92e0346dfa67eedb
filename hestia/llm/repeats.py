"""Exact removal of repeated passages by prefix doubling.

Every byte position gets a name for the 1, 2, 4, ... bytes that begin there:
the name of the doubled length combines two names of the last length, at the
position and at the offset.  Names are hashes, so they are equal across documents
without a shuffle, and each document doubles its own.

Spark sorts names in two rounds.  First, of every window of ``LENGTH`` bytes the
smallest 64-byte name is its anchor, and neighbouring windows with one anchor
form a segment (about 19 windows).  Segments are sorted by anchor, name and position:
those that occur before are repeated as a whole, and those whose anchor is
unique drop out.  What is left, segments that share an anchor but differ, are
the edges of repeats; only their windows are sorted one by one, by the name of
the full length.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty, written
from hestia.session import ship_package
from hestia.sources.tables import read_table

LENGTH = 100  # bytes of a repeated string
ANCHOR = 64  # bytes of an anchor
RUN = 64  # most windows in a segment; its first and last window overlap
BLOCK = 1 << 18  # windows worked on at once, whatever the length of the text
GROUP = 2_000_000  # segments combined before they are shuffled


def join_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Names of pairs."""
    h = a * np.uint64(0x9E3779B97F4A7C15)
    h += b * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    return h


def window_names(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor and name of every window of ``LENGTH`` bytes, and where an anchor stands again soon after."""
    names, size = text.astype(np.uint64), 1
    while size < LENGTH:
        step = min(size, LENGTH - size)
        if size < 8:  # up to eight bytes are their own name
            names = names[:-step] | (names[step:] << np.uint64(8 * size))
        else:
            names = join_names(names[:-step], names[step:])
        size += step
        if size == ANCHOR:
            anchors = names
    width = LENGTH - ANCHOR + 1
    least = slide(np.minimum, anchors, width)
    # An anchor is the smallest name of some window over it.  One that stands twice, with no window in
    # between that misses both, may have equal windows around it, as in periodic text.
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(anchors == slide(np.maximum, np.r_[edge, least, edge], width))
    again = (anchors[at[1:]] == anchors[at[:-1]]) & (np.diff(at) <= width)
    return least, names, at[:-1][again]


def slide(of, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = of(values[:-step], values[step:])
        done += step
    return values


def blocks(text: bytes):
    """(begin, anchors, names, anchors that stand again) of the windows, in blocks of bounded size."""
    whole = np.frombuffer(text, dtype=np.uint8)
    for begin in range(0, len(whole) - LENGTH + 1, BLOCK):
        yield begin, *window_names(whole[begin:begin + BLOCK + LENGTH - 1])


def segments(text: bytes) -> np.ndarray:
    """Columns anchor, name, start, count, and whether windows inside may be equal, of all segments."""
    out = [np.empty((5, 0), np.int64)]
    for begin, anchors, names, again in blocks(text):
        change = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        sizes = np.diff(np.r_[change, len(anchors)])
        pieces = -(-sizes // RUN)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(change, pieces) + within * RUN
        count = np.diff(np.r_[start, len(anchors)])
        name = join_names(names[start], names[start + count - 1]) + count.astype(np.uint64)
        inner = np.searchsorted(again, start) < np.searchsorted(again, start + count + LENGTH - ANCHOR)
        out.append(np.stack([anchors[start].view(np.int64), name.view(np.int64), start + begin, count, inner]))
    return np.concatenate(out, axis=1)


def first_seen(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers sorted by keys and position, and which of them are the first with their keys."""
    order = np.lexsort((start, doc, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order
    doc, start = doc[order], start[order]
    return order, (doc == doc[head]) & (start == start[head])


def merged(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring ranges of a document as one."""
    order = np.lexsort((start, doc))
    doc, start, count = doc[order], start[order], count[order]
    end = start + count
    head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != end[:-1])]) if len(doc) else order
    last = np.r_[head[1:], len(doc)] - 1 if len(doc) else order
    return doc[head], start[head], end[last] - start[head]


ROW = "anchor bigint, name bigint, doc_id bigint, start bigint, count bigint, inner boolean, known boolean"


def _combined(held: list[np.ndarray]) -> pa.RecordBatch:
    """Rows for the shuffle: the first of equal segments, and ranges known to be repeated."""
    anchor, name, start, count, inner, doc = np.concatenate(held, axis=1)
    order, first = first_seen([anchor, name], doc, start)
    kept, rest = order[first], order[~first]
    known = merged(doc[rest], start[rest], count[rest])
    # Known ranges need no comparison; they are spread evenly.
    spread = join_names(known[0].view(np.uint64), known[1].view(np.uint64)).view(np.int64)
    columns = zip((anchor[kept], name[kept], doc[kept], start[kept], count[kept]), (spread, np.zeros_like(spread), *known))
    inner = np.r_[inner[kept] > 0, np.zeros(len(spread), bool)]
    flags = np.r_[np.zeros(len(kept), bool), np.ones(len(spread), bool)]
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), pa.array(inner), pa.array(flags)],
                                      ["anchor", "name", "doc_id", "start", "count", "inner", "known"])


def _gather(pieces):
    """``_combined`` batches from the columns of single documents."""
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += piece.shape[1]
        if size >= GROUP:
            yield _combined(held)
            held, size = [], 0
    if held:
        yield _combined(held)


def _with_doc(columns: np.ndarray, doc: int) -> np.ndarray:
    return np.concatenate([columns, np.full((1, columns.shape[1]), doc, np.int64)])


def list_segments(batches):
    def each():
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                yield _with_doc(segments(text.as_buffer()), doc)

    return _gather(each())


def list_windows(batches):
    """Single windows of the ranges marked as open."""

    def each():
        for batch in batches:
            for doc, text, marks in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("marks").to_pylist()):
                whole = np.frombuffer(text.as_buffer(), np.uint8)
                ranges = sorted((m["start"], m["count"]) for m in marks if not m["known"])
                for some in (ranges[i:i + BLOCK // RUN] for i in range(0, len(ranges), BLOCK // RUN)):
                    # The open passages one after another; windows across a seam are left out.
                    start, count = np.array(some).T
                    size = count + LENGTH - 1
                    base = np.cumsum(size) - size
                    anchors, names, _ = window_names(np.concatenate([whole[s:s + n] for s, n in zip(start, size)]))
                    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    at = np.repeat(base, count) + step
                    yield _with_doc(np.stack([anchors[at].view(np.int64), names[at].view(np.int64), np.repeat(start, count) + step,
                                              np.ones_like(at), np.zeros_like(at)]), doc)

    return _gather(each())


def covered(ranges: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges (begin, end)."""
    steps = np.zeros(size + 1, np.int64)
    ranges = np.clip(ranges, 0, size)
    np.add.at(steps, ranges[:, 0], 1)
    np.add.at(steps, ranges[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def cut_repeats(batches):
    for batch in batches:
        rows = []
        for doc, text, *marks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "marks", "more"))):
            ranges = [(m["start"], m["start"] + m["count"] + LENGTH - 1) for some in marks for m in some or () if m["known"]]
            out = covered(np.array(ranges, np.int64).reshape(-1, 2), len(text))
            kept = np.frombuffer(text, np.uint8)[~out].tobytes() if ranges else text
            spans = int(np.count_nonzero(np.diff(np.r_[0, out.view(np.int8)]) == 1))
            rows.append((doc, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def marked(rows: DataFrame) -> DataFrame:
    """Per document the ranges that begin repeated strings (known) and those still open.

    A row is repeated if the same name stands earlier.  The first with its name is
    open if other names share its anchor or windows inside may be equal; a single window never is.
    """
    group = Window.partitionBy("anchor", "known")
    place = F.rank().over(Window.partitionBy("anchor", "known", "name").orderBy("doc_id", "start"))
    mixed = (F.min("name").over(group) != F.max("name").over(group)) & (F.max("count").over(group) > 1)
    rows = rows.repartition("anchor").withColumn("_place", place).withColumn("_open", mixed | F.col("inner"))
    rows = rows.withColumn("known", F.col("known") | (F.col("_place") > 1)).filter("known OR _open")
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count", "known")).alias("marks"))


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` (as bytes) without null ids; of different texts under one id the one with the smallest hash."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty("text").cast("binary").alias("text"))
    rows = rows.filter("doc_id IS NOT NULL")
    digest = F.xxhash64("text")
    unclear = rows.groupBy("doc_id").agg(F.min(digest).alias("_least"), F.max(digest).alias("_most")).filter("_least != _most")
    if unclear.isEmpty():
        return rows
    return rows.join(unclear, "doc_id", "left").filter(F.coalesce(digest == F.col("_least"), F.lit(True))).select("doc_id", "text")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings that occur earlier.

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
    with a smaller ``doc_id`` or earlier in the same one.  Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept_sha256, kept`` (bytes), one row per input
    row with an id.  Null texts count as empty; rows repeated under one id do not repeat each other;
    of different texts under one id one is kept; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = one_text_per_id(docs)
    marks = written(marked(texts.mapInArrow(list_segments, ROW)))
    is_open = F.exists("marks", lambda m: ~m["known"])
    windows = texts.join(marks.filter(is_open), "doc_id").mapInArrow(list_windows, ROW)
    more = written(marked(windows).withColumnRenamed("marks", "more"))
    return texts.join(marks, "doc_id", "left").join(more, "doc_id", "left").mapInArrow(
        cut_repeats, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
