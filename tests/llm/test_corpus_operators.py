"""Near duplicates, repeats, neighbours, mixing and tokens against brute force on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash

import corpus_pipeline
from hestia.llm import mixing, neighbours, pieces, repeats, simhash, token_counts
from pyspark.sql import functions as F


def components(nodes, linked):
    """Smallest node reachable from each node."""
    group = {n: n for n in nodes}
    while True:
        before = dict(group)
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    group[a] = min(group[a], group[b])
        if group == before:
            return group


@pytest.mark.parametrize("task_rows", [1, 50_000])
def test_near_links_connect_what_brute_force_connects(spark, task_rows):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        for _ in range(3):
            prints.add(p := p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = dict(enumerate(sorted(prints | {0, 1, 2**64 - 1})))
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()], "node long, print long")
    links = {(r["a"], r["b"]) for r in simhash.near_links(table, task_rows=task_rows).collect()}
    assert all((prints[a] ^ prints[b]).bit_count() <= 64 for a, b in links)
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert components(prints, lambda a, b: (a, b) in links or (b, a) in links) == want


def plain_simhash(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups(spark):
    long = " ".join(f"w{i}" for i in range(500))
    texts = [None, "", "a b", "A  B", long, long + " end", "É a b c", "é a b c", " \t", "other words here"]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2], (None, "a b", 0)], "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    prints = {i: plain_simhash(t or "") for i, t, _ in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["print"] % 2**64, r["component_id"]) == (prints[r["doc_id"]], want[r["doc_id"]])
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def plain_repeats(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        kept = bytes(x for x, g in zip(raw, gone) if not g)
        out[doc] = (len(raw), len(raw) - len(kept), bytes(gone).replace(b"\0", b" ").decode().split().__len__(), hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(6)
    base = "".join(rng.choice("abc é\n") for _ in range(2000))
    docs = {0: None, 1: "", 2: "ab" * 300, 3: "a" * 700}
    for i in range(4, 120):
        a = rng.randint(0, 1800)
        part = rng.choice([base[a:a + rng.randint(0, 400)], base[a:a + 150] + "é" + base[a + 151:a + 300], "ab" * rng.randint(0, 200)])
        docs[i] = part + rng.choice(["", "a" * rng.randint(0, 300), part])
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("marks", F.lit(1)).repartition(5)
    got = {r["doc_id"]: tuple(r)[1:5] for r in repeats.remove_repeats(table).collect()}
    assert got == plain_repeats(docs)
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_repeats_in_short_periodic_passages_match_brute_force(spark):
    rng = random.Random(9)
    units = [("".join(rng.choices("0123456789abcdef-", k=period)), size)
             for period in (36, 37, 38) for size in range(137, 166) for _ in range(4)]
    docs = {i: (unit * 5)[:size] for i, (unit, size) in enumerate(units)}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:5] for r in repeats.remove_repeats(table).collect()}
    assert got == plain_repeats(docs)


def test_neighbours_reach_nine_tenths(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:1400] = vectors[1000]  # many copies
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [1.0, None] * 8, 0), (5080, [1.0], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    exact, hits = vectors.astype(np.float64), 0
    assert sorted(got) == list(range(0, 3000, 20))
    for q, found in got.items():
        near = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -near)) if i != q][:20]
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(score - near[i]) < 1e-9 for i, score in found)
        hits += len({i for i, _ in found} & set(order))
    assert hits >= 0.9 * 20 * len(got)
    assert [i for i, _ in got[1000]] == list(range(1001, 1021))


def test_queries_go_on_until_they_have_enough_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "part_count", lambda n: 60)  # about ten vectors each
    monkeypatch.setattr(neighbours, "TARGET", 0.01)
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    table = spark.createDataFrame([*rows, (7, rows[8][1])], "vec_id long, embedding array<double>")  # one id has two vectors
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0).groupBy("query_id").agg(
        F.count("vec_id").alias("n"), F.count_distinct("vec_id").alias("ids")).collect()
    assert len(found) == 30 and {(r["n"], r["ids"]) for r in found} == {(20, 20)}
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Share, stop at twice the size, share the excess again, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else level * weight[s]
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    sources = ["b", "a", None, "é", "Z", "hot"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), "hot" if i % 3 else rng.choice(sources), 1.0) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9999, None, "a", 1.0)], "doc_id long, text string, source string, size double")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == 3001 and sorted(got) == sorted(mixing.mix_sources(docs.repartition(9)).collect())
    source, size, taken = {i: s for i, _, s, _ in rows} | {9999: "a"}, Counter(), Counter()
    for r in got:
        size[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    want = plain_targets(size)
    for r in got:
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]]) and r["source_size"] == size[source[r["doc_id"]]]
    assert all(abs(taken[s] - want[s]) <= 60 for s in size)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" if i % 2 else "t") for i in range(8000)], "doc_id long, text string, source string")
    quality = docs.select("doc_id", F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(0.5).alias("weight"))
    good = {r["good"]: r["n"] for r in mixing.mix_sources(docs, quality, share=0.5).groupBy((F.col("doc_id") % 4 < 2).alias("good")).agg(
        F.sum("copies").alias("n")).collect()}
    assert good[True] > 2 * good[False]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_model()


def test_long_texts_are_encoded_as_a_whole(spark, vocabulary):
    rng = random.Random(9)
    alphabets = ["a", "aaaab", "etaoin shrdlu  ", "日本語éü😀a", "0123456789abcdef", "ab\n c.!=-"]
    texts = [None, "", " ", "\n", " x ", *("".join(rng.choice(a) for _ in range(rng.randint(1, 500))) for a in alphabets * 8)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, token_ids int")
    library = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    encoded = pieces.encode_texts(docs.union(docs), vocabulary, chunk=40)  # most texts are long here
    got = encoded.collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == library.encode(text) and r["lossless"], text
    back = pieces.decode_tokens(encoded, vocabulary).select("doc_id", "text").distinct().collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_counts_follow_edits():
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    counts = token_counts.TokenCounter(ranks)
    assert isinstance(counts.encoding, tiktoken.Encoding)
    rng = random.Random(10)
    parts = ["word", " the", " ", "   ", "\n\n", "'", "re", "s", "12", "é", "😀", "!?", " a", "\t"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 600)))
        tree = token_counts.Tree(counts.leaves(token_counts.SPLIT.findall(text)))
        for _ in range(4):
            start, removed = rng.randint(0, len(text) + 2), rng.choice([0, 1, 3, 40])
            fresh = "".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 90])))
            text, tree, _ = token_counts.edit(text, tree, start, removed, fresh, counts)
            assert tree.tokens[1] == len(counts.encoding.encode_ordinary(text))
            assert tree.chars[1] == len(text)


def test_edits_in_a_table(spark):
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    docs = spark.createDataFrame([(1, "one two three " * 200, 5), (2, None, 5), (None, "x", 5)], "doc_id long, text string, n_tokens int")
    counted = token_counts.count_tokens(docs, ranks)
    change = F.array(F.struct(F.lit(1400).alias("start"), F.lit(5).alias("removed"), F.lit(" new").alias("inserted")))
    edited = token_counts.apply_edits(counted.withColumn("edits", F.when(F.col("doc_id") == 1, change)), ranks)
    counts = token_counts.TokenCounter(ranks)
    for r in edited.collect():
        assert r["n_tokens"] == len(counts.encoding.encode_ordinary(r["text"]))
        assert r["n_recounted"] < 900


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    speak = lambda: " ".join("".join(rng.choice(["ka", "tor", "im", "os"]) for _ in range(3)) for _ in range(80))
    texts = [speak() for _ in range(60)]
    texts += [texts[0], "12345", None, texts[1] + " token=abcdefgh12345"]  # a made-up credential
    rows = [(i, t, "xx", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = seen[name] = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
    ids = {name: {r["doc_id"] for r in df.collect()} for name, df in seen.items()}
    assert ids["known_languages"] == set(range(61)) | {63}
    assert 60 not in ids["one_of_near_duplicates"] and ids["one_of_near_duplicates"] >= set(range(60))
    assert ids["without_secrets"] == ids["one_of_near_duplicates"]
    assert seen["without_secrets"].filter(F.col("text").contains("token=")).isEmpty()
    assert corpus_pipeline.run(spark, str(tmp_path)).filter("lossless").count() > 0
