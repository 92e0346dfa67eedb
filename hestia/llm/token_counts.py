"""Token counts that follow edits.

Every document keeps a segment tree over its pre-tokens: leaves of some
neighbouring pre-tokens with their characters and tokens, inner nodes with
the sums.  An edit re-encodes the pre-tokens it touches and a little context
before and after, then updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from hestia.llm.common import list_column, text_or_empty
from hestia.session import ship_package

# Splits text into pre-tokens; no token crosses their borders.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PRE_TOKEN)
LEAF = 64  # pre-tokens
CACHE = 300_000  # pre-tokens whose count is remembered per worker


class TokenCounter:
    """Counts the tokens of byte-level BPE ranks, given as the bytes of a .tiktoken file."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "counts", pat_str=PRE_TOKEN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> int:
        known, total = self.known, 0
        for piece in pieces:
            n = known.get(piece)
            if n is None:
                if len(known) >= CACHE:
                    known.clear()
                n = len(self.encoding.encode_ordinary(piece))
                if len(piece) <= 64:
                    known[piece] = n
            total += n
        return total

    def leaves(self, pieces: list[str]) -> list[tuple[int, int]]:
        """(characters, tokens) of every ``LEAF`` pre-tokens."""
        groups = (pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF))
        return [(sum(map(len, group)), self.count(group)) for group in groups]


@lru_cache(maxsize=2)
def counter(ranks: bytes) -> TokenCounter:
    return TokenCounter(ranks)


class Tree:
    """Sums of characters and tokens in heap order: node i has the children 2i and 2i + 1, the root is 1."""

    def __init__(self, leaves: list[tuple[int, int]]):
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.used = len(leaves)
        fill = [(0, 0)] * (self.size - len(leaves))
        self.chars, self.tokens = ([0] * self.size + [x[k] for x in [*leaves, *fill]] for k in (0, 1))
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    @classmethod
    def stored(cls, chars: list[int], tokens: list[int], used: int) -> Tree:
        tree = cls.__new__(cls)
        tree.size, tree.used, tree.chars, tree.tokens = len(chars) // 2, used, chars, tokens
        return tree

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where it begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if position >= begin + self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return i - self.size, begin

    def leaves(self) -> list[tuple[int, int]]:
        span = slice(self.size, self.size + self.used)
        return list(zip(self.chars[span], self.tokens[span]))

    def replace(self, first: int, last: int, fresh: list[tuple[int, int]]) -> Tree:
        """Put ``fresh`` in place of the leaves ``first`` to ``last`` (exclusive)."""
        if len(fresh) != last - first:
            leaves = self.leaves()
            return Tree(leaves[:first] + fresh + leaves[last:])
        touched = set()
        for i, (chars, tokens) in enumerate(fresh, self.size + first):
            self.chars[i], self.tokens[i] = chars, tokens
            touched.add(i // 2)
        while touched and touched != {0}:
            for i in touched:
                self._add_up(i)
            touched = {i // 2 for i in touched}
        return self


def edit(text: str, tree: Tree, start: int, removed: int, inserted: str, counts: TokenCounter) -> tuple[str, Tree, int]:
    """The new text, its tree, and how many characters were encoded again.

    A pre-token depends on at most two characters after it, and on the rest of
    a run of blanks.  So encoding starts at a leaf that begins at least three
    characters before the edit and does not follow a blank, and it stops at
    the first old leaf border after the edit that is a border of the new text too.
    """
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    new = text[:start] + inserted + text[end:]
    shift = len(new) - len(text)
    first, begin = tree.leaf_at(max(0, start - 3))
    while begin and text[begin - 1].isspace():
        first, begin = tree.leaf_at(begin - 1)
    last, border = first, begin  # the old leaves up to ``last`` end at ``border``
    pieces, at = [], begin
    for m in SPLIT.finditer(new, begin):
        while last < tree.used and (border < end or border + shift < at):
            border += tree.chars[tree.size + last]
            last += 1
        if at == border + shift and border >= end and last > first:
            break
        pieces.append(m[0])
        at = m.end()
    else:
        last = tree.used
    return new, tree.replace(first, last, counts.leaves(pieces)), at - begin


COUNTED = "n_tokens bigint, n_leaves int, chars array<int>, tokens array<int>"


def _arrays(trees: list[Tree]) -> list[pa.Array]:
    flat = lambda name: list_column([x for t in trees for x in getattr(t, name)], [2 * t.size for t in trees], pa.int32())
    return [pa.array([t.tokens[1] if t.size else 0 for t in trees], pa.int64()), pa.array([t.used for t in trees], pa.int32()),
            flat("chars"), flat("tokens")]


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, text`` and the tree of every row: ``n_tokens, n_leaves, chars, tokens``.

    A null text counts as empty and has no tokens; ids are passed on as they
    are; further columns are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def build(batches):
        counts = counter(shared.value)
        for batch in batches:
            trees = [Tree(counts.leaves(SPLIT.findall(text))) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *_arrays(trees)], [*batch.schema.names, "n_tokens", "n_leaves", "chars", "tokens"])

    clash = [c for c in ("n_tokens", "n_leaves", "chars", "tokens") if c in docs.columns]
    rows = docs.drop(*clash).withColumn("text", text_or_empty("text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(build, f"{fields}, {COUNTED}")


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """Counts after the ``edits`` (start, removed, inserted) of every row, applied in order.

    Takes rows of ``count_tokens`` with that column; null edits count as none.
    Returns ``doc_id``, the new ``text``, its tree and ``n_recounted``, the
    characters encoded again.
    """
    spark = counted.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def update(batches):
        counts = counter(shared.value)
        for batch in batches:
            texts, trees, spent = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("text", "chars", "tokens", "n_leaves", "edits"))
            for text, chars, tokens, used, edits in zip(*columns):
                tree, total = Tree.stored(chars, tokens, used), 0
                for change in edits or ():
                    text, tree, n = edit(text, tree, change["start"], change["removed"], change["inserted"] or "", counts)
                    total += n
                texts.append(text)
                trees.append(tree)
                spent.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), *_arrays(trees), pa.array(spent, pa.int64())],
                ["doc_id", "text", "n_tokens", "n_leaves", "chars", "tokens", "n_recounted"])

    rows = counted.select("doc_id", "text", "chars", "tokens", "n_leaves", "edits")
    return rows.mapInArrow(update, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, {COUNTED}, n_recounted bigint")
