"""Aligned tokens against the two libraries' encodings of whole texts, on small made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hestia.llm import alignment


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


def plain_groups(text, first, second):
    """Groups of a whole text from both libraries' own encodings."""
    letters = {}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for b in range(256):
        letters[chr(b if b in printable else 256 + len([x for x in range(b) if x not in printable]))] = b
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    raw_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    raw_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
        return []
    ends = [{len(b"".join(raw[:i + 1])): i + 1 for i in range(len(raw))} for raw in (raw_a, raw_b)]
    out, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        out.append((a[i:ends[0][end]], b[j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return out


@pytest.mark.parametrize("chunk, frequent", [(50, 40), (32_768, 10**6)])
def test_links_match_whole_encodings(spark, vocabularies, chunk, frequent):
    rng = random.Random(chunk)
    parts = ["word", " the", " internationalization", " ", "  ", "\n", "\n\n", "\t", "\x1c", " é", "é", " ́", "😀", "!?", "<|endoftext|>", "<s>", "'s", " 2027",
             "x" * 40, " don't", ".", ", ", "日本", "\xa0"]
    texts = [None, "", " ", "a", "a ▁ b", "<0x41>", *("".join(rng.choices(parts, k=rng.choice([1, 4, 60]))) for _ in range(120))]
    rows = [*((i, t, 1) for i, t in enumerate(texts)), (None, "no id", 1), (3, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    first = Tokenizer.from_str(vocabularies[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    groups = [plain_groups(t or "", first, second) for _, t, _ in rows]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    want = []
    for (doc_id, _, _), g, found in zip(rows, groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
                     sum(n for pair, n in found.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in found.items()),
                     hashlib.sha256(text.encode()).hexdigest() if g else ""))
    got = alignment.rate_links(docs, *vocabularies, chunk=chunk, frequent=frequent).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert alignment.rate_links(docs.limit(0), *vocabularies).count() == 0


def test_joining_fragments_is_associative(vocabularies):
    codec = alignment.Aligner(*vocabularies)
    text = " internationalization of 日本 and 😀 counterrevolutionaries" * 9
    open_ends = 0
    for chunk in range(50, 70):
        parts = [codec.range(*r) for r in alignment.byte_ranges(text, chunk)]
        left = right = None
        for part in parts:
            left = part if left is None else codec.join(left, part)
        for part in reversed(parts):
            right = part if right is None else codec.join(part, right)
        assert left == right and codec.finish(left) == codec.text(text[1:])
        open_ends += sum(bool(p.tail[0] or p.tail[1]) for p in parts)
    assert open_ends
