"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from covering locality-sensitive hashing (Pagh, 2016). Every bit of the
fingerprint gets a number of ``radius + 1`` binary digits, none of them zero; table ``t``
compares the bits whose number has an odd count of digits in common with ``t``. For any
``radius`` bits there is a table that looks at none of them, so two fingerprints within the
radius always meet in a table: unlike sampled bits, these miss no pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.components import connected_components
from lexigraph.llm.tables import look_up, read, stored

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
BITS = 64


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks such that any ``radius`` of the 64 bits lie outside at least one of them."""
    tables = range(1, 2 ** (radius + 1))
    numbers = [1 + bit % len(tables) for bit in range(BITS)]
    return [sum(1 << bit for bit, n in enumerate(numbers) if (n & t).bit_count() % 2) for t in tables]


def simhash(text: str | None) -> int:
    """The fingerprint of a text: each bit as in most of its shingles' hashes; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(SHINGLE_WORDS, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed number of 64 bits, for every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = np.array([simhash(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        sign, "doc_id long, fingerprint long"
    )


def _signed(mask: int) -> Column:
    return F.lit(mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask).cast("long")


def close_pairs(different: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints at most two bits apart, directly or through others.

    ``different`` holds each ``fingerprint`` once. Two that are alone in a bucket of some
    table are compared. The members of fuller buckets are not compared with each other:
    two fingerprints differ in at most two bits exactly if one bit of each can be flipped,
    or none, to give the same number. So each lists those 65 numbers, and whatever shares
    one is linked. No number is listed more than 65 times.
    """
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("key"))
                     for t, m in enumerate(covering_masks(RADIUS))])
    placed = different.select("fingerprint", F.inline(keys))
    buckets = placed.groupBy("table", "key").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("n > 1")
    buckets = stored(buckets, "buckets")
    pairs = buckets.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)).select("a", "b")

    crowded = placed.join(buckets.where("n > 2").select("table", "key"), ["table", "key"], "left_semi")
    flips = F.array(F.lit(0).cast("long"), *[_signed(1 << bit) for bit in range(BITS)])
    near = crowded.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    meeting = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("number")).agg(
        F.array_sort(F.collect_list("fingerprint")).alias("found")
    ).where(F.size("found") > 1)
    linked = meeting.select(F.col("found")[0].alias("a"), F.explode(F.slice("found", 2, BITS)).alias("b"))
    return pairs.union(linked).distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its fingerprint and the group of near copies it belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among all documents reachable over fingerprints that
    differ in at most two bits (null if none of them has an id).

    ASCII letters are compared without case. A text of one or two words is one shingle. Null
    and blank texts have the fingerprint zero, which is linked like any other. Equal
    fingerprints are folded before anything is compared, so copies cost nothing; other
    columns are not read.
    """
    signed = stored(fingerprints(docs, id_col, text_col), "fingerprints")
    different = signed.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"))
    different = stored(different, "different")
    components = connected_components(close_pairs(different.select("fingerprint")))
    placed = different.join(components, different["fingerprint"] == components["node"], "left").select(
        "fingerprint", "n", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    placed = stored(placed, "placed")
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    named = stored(placed.join(lowest, "component").select("fingerprint", "n", "component_id"), "named")
    return look_up(signed, named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups of near copies of all documents of the ``documents`` table."""
    return simhash_components(read(spark, folder, "documents"))
