"""A homomorphic multiset hash of a text's paragraphs, implemented as column expressions.

Each paragraph is hashed to a vector of 64 signed 16-bit integers, and a text's fingerprint is the
lane-wise sum of these vectors modulo 2**32 (Bellare and Micciancio, "A New Paradigm for
Collision-free Hashing", 1997). The fingerprint is order-independent but sensitive to duplicates.
It can be updated incrementally by adding or subtracting a paragraph's vector, without reading the
rest of the text. Lanes are wider than their summands, so the angle between two fingerprints also
estimates the paragraph overlap between the texts. The hash is not cryptographic.

A paragraph is a non-blank line, trimmed of spaces, tabs and carriage returns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsync.llm.columns import text_or_empty, bind_once

LANES = 64
LANE_BITS = 32
SUMMAND_BITS = 16
PADDING = " \t\r"


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `fingerprint`, an array of 64 integers, without a shuffle.

    Texts are hashed in full, regardless of length. Null, empty or blank text has an all-zero
    fingerprint, and identical texts have identical fingerprints. Empty input gives empty output.
    An existing `fingerprint` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(text)))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of `text`, treating null as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(PADDING))), ""
    )
    seeds = F.sequence(F.lit(1), F.lit(LANES * SUMMAND_BITS // 64))

    def compute_lanes(paragraphs: Column) -> Column:
        hashes = F.transform(
            seeds, lambda s: F.transform(paragraphs, lambda p: F.xxhash64(s, p))
        )
        return F.flatten(F.transform(hashes, _lane_sums))

    return bind_once(paragraphs, compute_lanes)


def insert_text(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting the text `paragraphs` at any paragraph boundary."""
    return combine(base_fingerprint, fingerprint(paragraphs))


def delete_text(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after deleting the complete paragraphs in the text `paragraphs`."""
    return F.zip_with(
        base_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def combine(first: Column, second: Column) -> Column:
    """Add two fingerprints to get the fingerprint of both texts' paragraphs combined."""
    return F.zip_with(first, second, lambda a, b: _wrap_to_int32(a.cast("long") + b))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph count vectors, clamped to [0, 1].

    Identical fingerprints score 1. Texts with no shared paragraphs score 0, with noise of about 1/8.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    cosine = F.try_divide(
        dot(first, second), F.sqrt(dot(first, first) * dot(second, second))
    )
    clamped = F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    return F.when(first == second, 1.0).otherwise(clamped)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as 512 lowercase hex digits."""
    hex_lanes = F.transform(
        lanes, lambda lane: F.hex(F.pmod(lane, F.lit(1 << LANE_BITS)))
    )
    padded = F.transform(hex_lanes, lambda lane: F.lpad(lane, LANE_BITS // 4, "0"))
    return F.lower(F.array_join(padded, ""))


def _lane_sums(hashes: Column) -> Column:
    """Split 64-bit hashes into signed 16-bit summands and sum them per lane."""

    def sum_lane(shift: int) -> Column:
        def add_summand(acc: Column, hash_value: Column) -> Column:
            return acc + F.shiftright(F.shiftleft(hash_value, shift), 64 - SUMMAND_BITS)

        return _wrap_to_int32(F.aggregate(hashes, F.lit(0).cast("long"), add_summand))

    return F.array(*map(sum_lane, range(0, 64, SUMMAND_BITS)))


def _wrap_to_int32(value: Column) -> Column:
    """Wrap a long modulo 2**32 into a signed 32-bit integer."""
    return F.shiftright(F.shiftleft(value, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
