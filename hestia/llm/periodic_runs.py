"""Stretches of words that repeat with a fixed period, in texts of any length.

A run has period p if words p apart are identical.  Periods are searched by
octave, from 2^k to 2^(k+1) - 1 words.  For each octave a document is cut into
overlapping tiles that grow with the period, so that tasks can solve them
independently.  In a tile every multiple of 2^k is a boundary, and the
Z-function there tells how far the text agrees with itself p words later.  A
run of at least four periods covers a boundary whose value is 2p or more, so
only such values are followed to where they end.  What a tile finds is a
fragment of a run; Spark brings the fragments of a document and period
together and stitches those that overlap.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty, written
from hestia.llm.repeats import covered, join_names
from hestia.session import ship_package

TILE = 1 << 16  # words of the smallest tile; longer documents are spread over tasks
GROUP = 1 << 17  # words of short documents searched at once
PERIODS = 4  # a run lasts at least so many periods,
LEAST = 6  # and so many words


@lru_cache(maxsize=1 << 16)
def proper_parts(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    primes, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            primes.append(factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return tuple(period // f for f in (*primes, *([rest] if rest > 1 else [])))


def agreements(names: np.ndarray, size: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(boundary, period) for smallest periods of ``size`` to 2 ``size`` - 1 whose Z-value is twice the period or more.

    ``names`` has equal numbers where ``size`` equal words begin.
    """
    rows = n // size
    same = names[size:rows * size].reshape(-1, size) == names[:(rows - 1) * size:size, None]
    at = np.flatnonzero(same)
    c, p = at // size * size, at % size + size
    inside = c + 3 * p <= n
    c, p = c[inside], p[inside]
    for periods, sizes in ((0, 1), (2, -2), (2, -1)):  # with the first, these names cover two periods
        at = c + periods * p + sizes * size
        good = names[at] == names[at + p]
        c, p = c[good], p[good]
    least = np.ones(len(p), bool)
    for period in np.unique(p).tolist():
        here = np.flatnonzero(p == period)
        for part in proper_parts(period) if period > 1 else ():
            a, b = c[here], c[here] + period - size
            least[here] &= (names[a] != names[a + part]) | (names[b] != names[b + part])
    return c[least], p[least]


def fragments(words: np.ndarray, first: int, last: int) -> np.ndarray:
    """Rows (period, start, stop) of a tile: from ``start`` to ``stop`` every word equals the one a period later.

    Searches the periods of octaves ``first`` to ``last`` (exclusive) of word numbers.
    """
    names, n, out = join_names(words.astype(np.uint64), np.full(1, 1, np.uint64)), len(words), []
    for octave in range(last):
        size = 1 << octave
        if 3 * size > n:
            break
        if octave:
            half = size // 2
            names = join_names(names[:-half], names[half:])
            names = np.concatenate([names, np.zeros(half, np.uint64)])  # the last ones reach beyond the tile
        if octave < first:
            continue
        c, p = agreements(names, size, n)
        order = np.lexsort((c, p))
        c, p = c[order], p[order]
        new = np.flatnonzero(np.r_[True, (p[1:] != p[:-1]) | (c[1:] != c[:-1] + size)]) if len(c) else order
        for i, j in zip(new.tolist(), np.r_[new[1:], len(c)].tolist()):
            period, begin, end = int(p[i]), int(c[i]), int(c[j - 1]) + 2 * int(p[i])
            low, high = max(0, begin - size), min(end + size, n - period)
            before = np.flatnonzero(words[low:begin] != words[low + period:begin + period])
            after = np.flatnonzero(words[end:high] != words[end + period:high + period])
            out.append((period, low + before[-1] + 1 if len(before) else low, end + after[0] if len(after) else high))
    return np.array(out, np.int64).reshape(-1, 3)


def tiles(n: int, smallest: int) -> list[tuple[int, int, int, int]]:
    """(first octave, last octave, begin, end) of every tile of ``n`` words.

    Neighbours share half a tile: at least four periods of the octave, so a
    run that leaves one is long enough to be found in the next.
    """
    by_length, octave = {}, 0
    while PERIODS << octave <= n:
        by_length.setdefault(max(smallest, 2 * PERIODS << octave + 1), []).append(octave)
        octave += 1
    return [(octaves[0], octaves[-1] + 1, begin, min(begin + length, n))
            for length, octaves in by_length.items() for begin in range(0, max(1, n - length // 2), length // 2)]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts with one blank between words, the number of words of each, and all words as numbers."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    flat = lists.flatten()
    counts = np.diff(lists.offsets.to_numpy())
    empty = pc.equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if empty.any():  # an empty text counts as one empty word
        counts = counts - np.bincount(np.repeat(np.arange(len(counts)), counts)[empty], minlength=len(counts))
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)[~empty]
    return pc.binary_join(lists, " "), counts, numbers


FOUND = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]))


def search_short(counts: np.ndarray, numbers: np.ndarray, tile: int) -> pa.Array:
    """Fragments of every document of up to ``tile`` words; null for longer ones."""
    ends = np.cumsum(counts)
    found, sizes = [np.empty((0, 3), np.int64)], np.zeros(len(counts), np.int64)
    i = 0
    while i < len(counts):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - counts[i] + GROUP, side="right")))
        short = np.flatnonzero(counts[i:j] <= tile) + i
        size = counts[short]
        # One after another, each closed by a number of its own that nothing equals.
        begin = np.cumsum(size + 1) - size - 1
        words = np.repeat(-1 - np.arange(len(short)), size + 1)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        words[np.repeat(begin, size) + inner] = numbers[np.repeat(ends[short] - size, size) + inner]
        rows = fragments(words, 0, max(0, int(size.max(initial=0)) // PERIODS).bit_length())
        doc = np.searchsorted(begin, rows[:, 1], side="right") - 1
        order = np.argsort(doc, kind="stable")
        rows, doc = rows[order], doc[order]
        found.append(rows - np.stack([np.zeros_like(doc), begin[doc], begin[doc]], axis=1))
        sizes[short] = np.bincount(doc, minlength=len(short))
        i = j
    flat = np.concatenate(found)
    offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32), mask=np.r_[counts > tile, False])
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in flat.T], fields=list(FOUND.value_type)))


def runs_of(rows: DataFrame, tile: int) -> DataFrame:
    """``row, runs`` from written rows with their fragments (``found``) or, if long, only their text."""

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                numbers = split_words(pa.array([text.as_py()]))[2].astype(np.int32)
                for first, last, begin, end in tiles(len(numbers), tile):
                    yield pa.RecordBatch.from_pylist([{"row": row, "first": first, "last": last, "begin": begin,
                                                       "words": numbers[begin:end].tobytes()}], schema=CUT)

    def solve(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = fragments(np.frombuffer(row["words"], np.int32), row["first"], row["last"])
                period, start, stop = found.T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), row["row"])), pa.array(period), pa.array(start + row["begin"]), pa.array(stop + row["begin"])],
                    ["row", "period", "start", "stop"])

    CUT = pa.schema([("row", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("begin", pa.int64()), ("words", pa.binary())])
    cuts = rows.filter("found IS NULL").select("row", "text").mapInArrow(cut, "row bigint, first int, last int, begin bigint, words binary")
    of_long = cuts.repartition("row", "first", "begin").mapInArrow(solve, "row bigint, period bigint, start bigint, stop bigint")
    pieces = rows.select("row", F.inline("found")).union(of_long)

    in_order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = pieces.withColumn("_new", F.when(F.col("start") <= reached, 0).otherwise(1))
    stitched = apart.withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("row", "period", "_run").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    whole = stitched.filter(F.col("length") >= F.greatest(F.lit(LEAST), PERIODS * F.col("period")))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row.

    ``runs`` lists (start, period, length) in words, by start: the longest
    stretches with that smallest period, of at least four periods and six
    words.  ``collapsed`` is the text with one blank between words and, of
    every run, only the first period.  A null text counts as empty and has no
    runs; repeated and null ids keep their rows; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            texts, counts, numbers = split_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, search_short(counts, numbers, tile)], ["doc_id", "text", "found"])

    def drop(batches):
        for batch in batches:
            kept = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = text.split(" ")
                gone = covered(np.array([(r["start"] + r["period"], r["start"] + r["length"]) for r in runs], np.int64).reshape(-1, 2), len(words))
                kept.append(" ".join([words[i] for i in np.flatnonzero(~gone).tolist()]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    searched = rows.mapInArrow(search, f"doc_id {id_type}, text string, found array<struct<period:bigint,start:bigint,stop:bigint>>")
    run_type = "array<struct<start:bigint,period:bigint,length:bigint>>"
    none = F.array().cast(run_type)
    # Most texts have no fragment and are done; searching them again is cheaper than storing them.
    plain = searched.filter("size(found) = 0").select("doc_id", none.alias("runs"), F.col("text").alias("collapsed"))
    kept = written(searched.filter("found IS NULL OR size(found) > 0").withColumn("row", F.monotonically_increasing_id()))
    found = kept.select("row", "doc_id", "text").join(runs_of(kept, tile), "row", "left")
    changed = found.select("doc_id", "text", F.coalesce("runs", none).alias("runs")).mapInArrow(drop, f"doc_id {id_type}, runs {run_type}, collapsed string")
    return plain.union(changed)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with most periods, and digests of all runs and of the collapsed text, per row.

    Of runs with equally many periods, the one that starts first counts, then the one with the smaller period.
    """
    better = F.expr("""reduce(runs, CAST(NULL AS STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>), (best, r) ->
        IF(best IS NULL OR r.length * best.period > best.length * r.period, r, best))""")
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    return collapse_runs(docs).withColumn("_best", better).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length DIV _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
