"""Periodic runs against a plain search of every period, on small made-up texts."""

import random

import numpy as np
import pytest

from hestia.llm import periodic_runs


def plain_runs(words):
    """(start, period, length) of every run, trying all periods from the smallest."""
    out = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                out.setdefault((i, j + p), p)  # a longer period of the same stretch is a multiple
            i = j + 1
    return sorted((a, p, b - a) for (a, b), p in out.items())


def made_up_texts(rng, n):
    for _ in range(n):
        words = []
        while len(words) < rng.choice([0, 5, 60, 400]):
            unit = [rng.choice("ab") if rng.random() < 0.5 else str(rng.randrange(50)) for _ in range(rng.choice([1, 2, 3, 5, 8, 30]))]
            words += (unit * rng.choice([1, 1, 3, 4, 5, 9]))[:rng.randrange(1, 300)]
        yield words


@pytest.mark.parametrize("tile", [16, 1 << 16])
def test_runs_match_a_search_of_every_period(spark, tile):
    rng = random.Random(tile)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, ["a", "b"] * 4, ["a", "a", "b"] * 90, *made_up_texts(rng, 120)]
    blanks = [" ", "  ", "\n", "\t", "\r\n", "\x0b\x0c "]
    rows = [(i, rng.choice(["", " "]) + "".join(w + rng.choice(blanks) for w in words), 1) for i, words in enumerate(texts)]
    rows += [(1000, None, 1), (None, "x\x1cy x y", 1), rows[8], rows[8]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.collapse_runs(docs, tile).collect()
    assert len(got) == len(rows)
    for r in got:
        words = {None: ["x\x1cy", "x y"], 1000: []}.get(r["doc_id"]) or (texts[r["doc_id"]] if r["doc_id"] in range(len(texts)) else [])
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.collapse_runs(docs.limit(0), tile).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8 + "d e f " * 8), (2, "a b c")], "doc_id long, text string")
    first, second = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 3, 9, 8, 1, 8000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None) and second["runs_sha256"] and second["collapsed_sha256"]


def test_a_tile_covers_every_run_of_its_octave():
    for n in (100, 1000, 5000):
        cuts = periodic_runs.tiles(n, 64)
        for period in (1, 3, 8, n // 9, n // 4):
            own = [(a, b) for first, last, a, b in cuts if first <= period.bit_length() - 1 < last]
            reach = np.zeros(n, bool)
            for a, b in own:
                reach[a:b] = True
            assert reach.all() and all(b - c >= 4 * period for (_, b), (c, _) in zip(own, own[1:]))
