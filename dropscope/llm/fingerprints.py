"""Fingerprints of documents that can be merged, and tell how much of one text another holds.

A fingerprint keeps every hash of a text's shingles that lies below a fixed share of the
hash range. Long texts have long fingerprints, so a short text can be found in a much
longer one, and the fingerprint of several texts together follows from theirs alone. A
text without such a hash keeps its smallest one.

Everything here is built from DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropscope.llm.quality import let, words

#: Words of a shingle, and one in how many hashes is kept.
SHINGLE_WORDS, KEEP_ONE_IN = 5, 8
_HASHES = "array<bigint>"
#: Hashes below this are kept: signed 64-bit numbers start at -2**63.
_LIMIT = -(1 << 63) + (1 << 64) // KEEP_ONE_IN


def _thinned(hashes: Column) -> Column:
    """The hashes below the limit, or else the smallest, sorted and each once."""
    def chosen(low: Column, all_: Column) -> Column:
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array_compact(F.array(F.array_min(all_))))

    return let(hashes, lambda all_: let(F.filter(all_, lambda h: h < F.lit(_LIMIT)), lambda low: chosen(low, all_)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as a sorted array of hashes.

    Shingles are runs of five words; a text of fewer words is one shingle. White space
    between words doesn't matter. A null text counts as empty, and a text without words
    has an empty fingerprint.
    """
    def shingles(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(own) - SHINGLE_WORDS, F.lit(0)))
        # Places after the last word give null, which adds nothing to a hash.
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE_WORDS)]))

    hashes = F.transform(words(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))
    return let(hashes, lambda own: F.when(F.size(own) > 0, _thinned(shingles(own))).otherwise(F.array().cast(_HASHES)))


def merged(*fingerprints: Column) -> Column:
    """The fingerprint of several texts together; shingles across their borders don't count."""
    return _thinned(F.flatten(F.array(*fingerprints)))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the shorter text's shingles that the other text holds, from 0 to 1.

    Two texts without words are alike; one without words shares nothing with any other.
    """
    shared, least = F.size(F.array_intersect(a, b)), F.least(F.size(a), F.size(b))
    return F.when(least > 0, shared / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of all shingles of two texts that both hold, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every > 0, shared / every).otherwise(F.lit(1.0))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string: 16 hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
