"""Near-duplicate documents by SimHash.

Fingerprints within a few bits of each other are found by joining a binary
trie of all fingerprints with itself: node pairs are traversed together, the
bits in which their paths differ are added up, and a pair is dropped once it
has spent the error budget.

To spread the join, the fingerprints are put into ``budget + 1`` tries, each
with another part of the 64 bits on top.  Two fingerprints within the budget
agree on at least one part, so in one of the tries their paths do not differ
in the top part.  It is enough to join each subtree below the top part with
itself, and those subtrees are independent.  A subtree too large for one task
is traversed by Spark, level by level, until its node pairs are small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.llm.common import text_or_empty, written
from hestia.llm.graph import connected_components
from hestia.session import ship_package
from hestia.sources.tables import read_table

SHINGLE = 3  # words
BUDGET = 2  # differing bits
SEED = 42
BITS = 64
TASK_ROWS = 50_000  # larger node pairs are split before a task traverses them
STEP = 6  # bits per level where Spark traverses the trie


def simhash(text: bytes, words: int = SHINGLE) -> int:
    """64 bits, each set if over half of the shingle hashes have it; 0 without words."""
    parts = text.lower().split()  # on bytes: A-Z and the six ASCII blanks only
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 8192):
        part = hashes[i:i + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the SimHash as a signed 64-bit number, one row per input row."""
    ship_package(docs.sparkSession)

    def hash_texts(batches):
        for batch in batches:
            made = np.array([simhash(text, words) for text in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "print"])

    rows = docs.select("doc_id", text_or_empty("text").cast("binary").alias("text"))
    return rows.mapInArrow(hash_texts, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print bigint")


def set_bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values)


def join_tries(prints: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray],
               spent: np.ndarray, depth: int, budget: int):
    """Pairs of positions in ``prints`` within ``budget`` bits, from node pairs ``a`` x ``b``.

    ``prints`` is sorted below every start node; a node is a range of it
    (begin, end).  ``spent`` is the number of bits in which the paths of a
    pair differ above ``depth``.  Pairs of single leaves are compared at once;
    a long frontier is worked off in parts, so memory stays bounded.
    """
    stack = [(depth, *a, *b, spent)]
    while stack:
        depth, a0, a1, b0, b1, spent = stack.pop()
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = (i != j) & (set_bits(prints[i] ^ prints[j]) <= budget)
            yield i[near], j[near]
            a0, a1, b0, b1, spent = (x[~leaf] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if len(a0) > 1 << 18:
            half = len(a0) // 2
            stack += [(depth, a0[:half], a1[:half], b0[:half], b1[:half], spent[:half]),
                      (depth, a0[half:], a1[half:], b0[half:], b1[half:], spent[half:])]
            continue
        am, bm = middle(prints, a0, a1, depth), middle(prints, b0, b1, depth)
        same = (a0 == b0) & (a1 == b1)
        children = []
        for left, right, cost in ((0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 0)):
            x0, x1 = ((am, a1) if left else (a0, am))
            y0, y1 = ((bm, b1) if right else (b0, bm))
            keep = (x1 > x0) & (y1 > y0) & (spent + cost <= budget)
            if (left, right) == (1, 0):
                keep &= ~same  # a node joined with itself has each pair of children once
            keep &= ~((x0 == y0) & (x1 == y1) & (x1 - x0 == 1))
            children.append((x0[keep], x1[keep], y0[keep], y1[keep], spent[keep] + cost))
        stack.append((depth + 1, *(np.concatenate(x) for x in zip(*children))))


def middle(prints: np.ndarray, begin: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Where, in each node's range, the bit at ``depth`` (from the top) turns from 0 to 1."""
    low, high = begin.copy(), end.copy()
    shift = np.uint64(BITS - 1 - depth)
    while (open_ := low < high).any():
        mid = (low + high) // 2
        one = ((prints[np.minimum(mid, len(prints) - 1)] >> shift) & np.uint64(1)).astype(bool)
        high = np.where(open_ & one, mid, high)
        low = np.where(open_ & ~one, mid + 1, low)
    return low


def spanning_links(n: int, pairs) -> tuple[np.ndarray, np.ndarray]:
    """Links from positions to the smallest position of their component; the pairs themselves are not kept."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != (up := root[root])).any():
                root = up
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def join_subtrees(batches, part_bits: int, budget: int):
    """Links within every subtree (``trie, top``) of a sorted partition; a subtree is never cut."""

    def links(rows: pa.Table):
        trie, top, bits, node = (rows.column(c).to_numpy() for c in ("trie", "top", "bits", "node"))
        prints = bits.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (trie[1:] != trie[:-1]) | (top[1:] != top[:-1])])
        ends = np.r_[starts[1:], len(prints)]
        many = ends - starts > 1
        starts, ends = starts[many], ends[many]
        pairs = join_tries(prints, (starts, ends), (starts, ends), np.zeros(len(starts), np.int64), part_bits, budget)
        a, b = spanning_links(len(prints), pairs)
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        trie, top = (batch.column(c).to_numpy() for c in ("trie", "top"))
        last = (trie != trie[-1]) | (top != top[-1])
        if last.any():  # all but the last subtree are complete
            cut = int(np.flatnonzero(last)[-1]) + 1
            rest = batch.slice(cut)
            held[-1] = batch.slice(0, cut)
            yield links(pa.Table.from_batches(held))
            held = [rest]
    if held:
        yield links(pa.Table.from_batches(held))


def split_subtrees(rows: DataFrame, part_bits: int, budget: int, task_rows: int) -> DataFrame:
    """Links within subtrees of more than ``task_rows`` fingerprints.

    Each fingerprint stands on both sides of its node pair.  Per level it goes
    to the child pairs whose paths differ in no more bits than are left;
    pairs with an empty side are dropped, pairs that have become small are
    compared, and the others go down another level.
    """
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m.bit_count()).alias("cost"))
                      for m in range(1 << STEP) if m.bit_count() <= budget])
    sides = F.explode(F.array(F.lit(0), F.lit(1))).alias("side")
    open_pairs = rows.select("bits", "node", sides, F.concat_ws("/", "trie", "top").alias("a"), F.lit(0).alias("spent"))
    open_pairs = written(open_pairs.withColumn("b", F.col("a")))
    found = None
    for depth in range(part_bits, BITS, STEP):
        width = min(STEP, BITS - depth)
        own = F.shiftrightunsigned("bits", BITS - depth - width).bitwiseAND((1 << width) - 1)
        other = own.bitwiseXOR(F.col("_m.mask"))
        child = lambda up, here: F.concat_ws("/", up, here)
        down = (
            open_pairs.withColumn("_m", F.explode(masks))
            .filter((F.col("spent") + F.col("_m.cost") <= budget) & (F.col("_m.mask") < (1 << width)))
            .select("bits", "node", "side", (F.col("spent") + F.col("_m.cost")).alias("spent"),
                    child("a", F.when(F.col("side") == 0, own).otherwise(other)).alias("a"),
                    child("b", F.when(F.col("side") == 1, own).otherwise(other)).alias("b"))
            .filter("a <= b")
        )
        sizes = down.groupBy("a", "b").agg(F.count_if(F.col("side") == 0).alias("n_a"), F.count_if(F.col("side") == 1).alias("n_b"))
        sizes = sizes.filter((F.col("n_a") > 0) & (F.col("n_b") > 0) & ((F.col("a") != F.col("b")) | (F.col("n_a") > 1)))
        down = written(down.join(sizes, ["a", "b"]))
        small = (F.col("n_a") <= task_rows) & (F.col("n_b") <= task_rows) if depth + width < BITS else F.lit(True)
        ready = down.filter(small)
        links = ready.groupBy("a", "b").applyInArrow(lambda pair: compare_sides(pair, budget), "a bigint, b bigint")
        found = links if found is None else found.union(links)
        open_pairs = down.filter(~small).drop("n_a", "n_b")
        if open_pairs.isEmpty():
            break
    return found


def compare_sides(pair: pa.Table, budget: int) -> pa.Table:
    """Links of one node pair, found by joining its two subtrees from the root."""
    side, bits, node = (pair.column(c).to_numpy() for c in ("side", "bits", "node"))
    one, two = (np.flatnonzero(side == s)[np.argsort(bits.view(np.uint64)[side == s])] for s in (0, 1))
    order = np.r_[one, two]
    prints, node = bits.view(np.uint64)[order], node[order]
    at = lambda *x: tuple(np.array([v]) for v in x)
    pairs = join_tries(prints, at(0, len(one)), at(len(one), len(order)), np.zeros(1, np.int64), 0, budget)
    a, b = spanning_links(len(order), pairs)
    return pa.table({"a": node[a], "b": node[b]})


def near_links(prints: DataFrame, budget: int = BUDGET, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links (``a, b``) that connect all ``node`` whose distinct ``print`` are within ``budget`` bits.

    The links span each component; not every close pair is listed.
    """
    spark = prints.sparkSession
    ship_package(spark)
    part_bits = BITS // (budget + 1)
    rotated = lambda by: F.shiftleft("print", by).bitwiseOR(F.shiftrightunsigned("print", BITS - by)) if by else F.col("print")
    turned = [F.struct(F.lit(i).alias("trie"), rotated(i * part_bits).alias("bits")) for i in range(budget + 1)]
    rows = prints.select("node", F.explode(F.array(*turned)).alias("_t")).select("_t.*", "node")
    rows = rows.withColumn("top", F.shiftrightunsigned("bits", BITS - part_bits))
    large = written(rows.groupBy("trie", "top").count().filter(F.col("count") > task_rows).drop("count"))
    some_large = not large.isEmpty()
    small = rows.join(large, ["trie", "top"], "left_anti") if some_large else rows
    placed = small.repartition("trie", "top").sortWithinPartitions("trie", "top", F.col("bits").bitwiseXOR(F.lit(-(2**63))))
    links = placed.select("trie", "top", "bits", "node").mapInArrow(
        lambda batches: join_subtrees(batches, part_bits, budget), "a bigint, b bigint")
    if some_large:
        links = links.union(split_subtrees(rows.join(large, ["trie", "top"]), part_bits, budget, task_rows))
    return links


def near_duplicates(docs: DataFrame, words: int = SHINGLE, budget: int = BUDGET, task_rows: int = TASK_ROWS) -> DataFrame:
    """``doc_id, print, component_id``: the smallest id reachable over links of at most ``budget`` differing bits.

    Documents with equal fingerprints are joined first, so copies are never
    paired.  A null text counts as empty; texts without words have
    fingerprint 0 and are linked like any other.  Repeated ids keep their rows;
    rows without an id keep theirs too, with a null ``component_id``.  Other columns are ignored.
    """
    printed = written(fingerprints(docs, words))
    nodes = printed.filter("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node"))
    joined = connected_components(near_links(nodes, budget, task_rows))
    groups = nodes.join(joined, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    out = printed.join(groups, F.col("print") == F.col("_print"), "left")
    return out.select("doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id; columns unchanged.

    Rows without an id stay.  Of rows that share an id one stays.
    """
    found = near_duplicates(docs)
    first = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    unnamed = docs.filter("doc_id IS NULL")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(unnamed)
