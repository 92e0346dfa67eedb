"""Threshold-scaled document fingerprints.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so fingerprints of very unequal documents stay comparable, and the
fingerprint of a union is the union of the fingerprints.  The smallest hash is always kept, so that
short texts have a fingerprint too.  Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hestia.llm.common import WORD, bind, text_or_empty

SHINGLE = 5  # words
FRACTION = 0.125  # of all shingle hashes


def shingle_hashes(text: str | Column, words: int = SHINGLE) -> Column:
    """A 64-bit hash of every run of ``words`` words; of all words if there are fewer; none for a blank text."""
    hashed = F.transform(F.regexp_extract_all(text_or_empty(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def runs(h: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(h) - words), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(words)]))
        return F.when(F.size(h) >= words, each).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>"))

    return bind(hashed, runs)


def fingerprint(text: str | Column, fraction: float = FRACTION, words: int = SHINGLE) -> Column:
    """Sorted distinct hashes below ``fraction`` of the range; the smallest one if none is."""
    limit = -(2**63) + int(fraction * 2**64)

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < F.lit(limit))
        return F.when(F.size(h) == 0, h).otherwise(
            bind(low, lambda kept: F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(
                F.array(F.array_min(h)))))

    return bind(shingle_hashes(text, words), keep)


def resemblance(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common shingles (Jaccard); 1 for two empty fingerprints."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def containment(part: str | Column, whole: str | Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first fingerprint."""
    of = F.size(part)
    return F.when(of == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / of)


def merge(fingerprints: Column, fraction: float = FRACTION) -> Column:
    """Fingerprint of several texts taken together, from an array of their fingerprints."""
    limit = -(2**63) + int(fraction * 2**64)

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < F.lit(limit))
        return F.when(F.size(low) > 0, low).otherwise(F.slice(h, 1, 1))

    return bind(F.array_sort(F.array_distinct(F.flatten(fingerprints))), keep)


def as_text(hashes: str | Column) -> Column:
    """16 hexadecimal digits per hash."""
    return F.concat_ws("", F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))))
