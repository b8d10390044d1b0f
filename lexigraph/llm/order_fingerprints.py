"""Order min-hash fingerprints of documents.

A fingerprint samples k-word sequences of a text by smallest hash, as min-hashing does,
but keeps the samples of a group in the order in which they stand in the text (Marcais et
al., 2019). Moving passages around therefore changes it, and the share of equal groups
follows edit distance rather than mere overlap of words. A sequence that occurs again
counts as a different one: each carries the number of its occurrence.

Everything is a DataFrame expression, evaluated row by row inside the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.tables import read

#: Words in a sequence.
K = 2
#: Bits that number the hash ranges; each range gives one sample, and two make a group.
RANGE_BITS = 7
#: A sample is a long: 39 bits of hash, then 24 bits of position in the text.
POSITION_BITS = 24
#: Documents whose neighbours one task finds, about, and the most id ranges there may be;
#: beyond that the ranges grow, and tasks sort them on disk if need be.
ROWS_PER_BUCKET, MOST_BUCKETS = 2_000, 5_000

NOT_WORD = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _sample(hashed: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hashed, 25), POSITION_BITS).bitwiseOR(position.cast("long"))


def _hash(sample: Column) -> Column:
    return F.shiftright(sample, POSITION_BITS)


def _position(sample: Column) -> Column:
    return sample.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _range(sample: Column) -> Column:
    return F.shiftright(sample, 63 - RANGE_BITS)


def _sequences(words: Column) -> Column:
    """A sample for every k-word sequence; the last ones of a text are shorter."""

    def sequence(word: Column, i: Column) -> Column:
        return _sample(F.xxhash64(word, *[F.get(words, i + n) for n in range(1, K)]), i)

    return F.sort_array(F.transform(words, sequence))


def _range_begins(samples: Column) -> Callable[[Column, Column], Column]:
    """Whether a sample is the first, hence smallest, of its range in sorted ``samples``."""
    return lambda s, i: (i == 0) | (_range(s) != _range(F.get(samples, i - 1)))


def _numbered(repeats: Column) -> Column:
    """Give the second and later occurrences of each sequence hashes of their own, made from their number."""
    begins = F.filter(
        F.transform(repeats, lambda s, i: F.when((i == 0) | (_hash(s) != _hash(F.get(repeats, i - 1))), i)),
        lambda i: i.isNotNull(),
    )

    def run(starts: Column) -> Callable[[Column, Column], Column]:
        return lambda start, j: F.transform(
            F.slice(repeats, start + 1, F.coalesce(F.get(starts, j + 1), F.size(repeats)) - start),
            lambda s, o: _sample(F.xxhash64(_hash(s), o), _position(s)),
        )

    return _let(begins, lambda starts: F.flatten(F.transform(starts, run(starts))))


def _smallest(ordered: Column) -> Column:
    """The smallest sample of each range, counting every occurrence of a sequence as a different one."""
    # One pass over all samples leaves the first of each range and those that repeat the one
    # before: two neighbours differ in the bits of the range, or in those of the position only.
    def differs(s: Column, i: Column) -> Column:
        difference = s.bitwiseXOR(F.coalesce(F.get(ordered, i - 1), F.lit(-1)))
        return (difference >= F.lit(1 << (63 - RANGE_BITS))) | (difference < F.lit(1 << POSITION_BITS))

    kept = F.filter(ordered, differs)

    def chosen(kept: Column) -> Column:
        firsts = F.filter(kept, _range_begins(kept))
        repeats = F.filter(kept, lambda s, i: ~_range_begins(kept)(s, i))
        both = _let(repeats, lambda r: F.sort_array(F.concat(firsts, _numbered(r))))
        return F.when(F.size(firsts) == F.size(kept), kept).otherwise(
            _let(both, lambda b: F.filter(b, _range_begins(b)))
        )

    return _let(kept, chosen)


def _groups(samples: Column) -> Column:
    """Hash the smallest samples of each two neighbouring ranges, in text order."""

    def group(sample: Column) -> Column:
        return F.shiftright(_range(sample), 1)

    def hashed(sample: Column, i: Column) -> Column:
        other = F.get(samples, i + 1)
        pair = F.when(
            _position(sample) < _position(other), F.xxhash64(_hash(sample), _hash(other))
        ).otherwise(F.xxhash64(_hash(other), _hash(sample)))
        value = F.when(group(other) == group(sample), pair).otherwise(F.xxhash64(_hash(sample)))
        first = (i == 0) | (group(F.get(samples, i - 1)) != group(sample))
        return F.when(first, F.shiftleft(group(sample), 24).bitwiseOR(F.shiftrightunsigned(value, 40)))

    return F.filter(F.transform(samples, hashed), lambda g: g.isNotNull())


def signature(text: Column) -> Column:
    """The fingerprint of a text as an array of longs, one per group; empty for a text without words."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, NOT_WORD))
    return _let(words, lambda w: _let(_sequences(w), lambda o: _let(_smallest(o), _groups)))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal groups of two signatures: 1 for equal texts, near 0 for unrelated ones."""
    larger = F.greatest(F.size(one), F.size(other))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / F.greatest(larger, F.lit(1)))


def as_text(signed: Column) -> Column:
    """A signature as a string of eight hexadecimal digits per group."""
    return F.array_join(F.transform(signed, lambda g: F.lpad(F.hex(g), 8, "0")), "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``doc_id``; the first row follows the last.

    The ids are cut into ranges that tasks order independently. The first row of each
    range is also sent to the range before it, so every row meets its successor. Rows with
    equal ids follow each other in the order of ``columns``; null ids come first.
    """
    n = min(docs.count() // ROWS_PER_BUCKET + 1, MOST_BUCKETS)
    quantiles = F.percentile_approx("doc_id", [i / n for i in range(n)], 20 * n)
    found = docs.agg(F.min("doc_id").alias("low"), quantiles.alias("at")).first()
    starts = sorted({found.low, *(found.at or [])} - {None})
    bounds = F.array(*[F.lit(s).cast("long") for s in starts]) if starts else F.array().cast("array<long>")
    own = F.greatest(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(1))
    before = F.when(F.col("bucket") == 1, F.lit(max(len(starts), 1))).otherwise(F.col("bucket") - 1)
    places = F.when(
        F.get(bounds, F.col("bucket") - 1) == F.col("doc_id"),
        F.array(F.struct(F.col("bucket").alias("b"), F.lit(False).alias("guest")), F.struct(before.alias("b"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("bucket").alias("b"), F.lit(False).alias("guest"))))
    placed = docs.withColumn("bucket", own).withColumn("place", F.explode(places))
    ordered = Window.partitionBy("place.b").orderBy("place.guest", "doc_id", *columns)
    return (
        placed.select("*", *[F.lead(c).over(ordered).alias(f"next_{c}") for c in columns])
        .where("not place.guest").drop("bucket", "place")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and an edited text that ends like the next document begins.

    The edited text keeps the first half of the characters (the larger half, if they are
    odd in number) and continues with as many characters of the next document as it lost,
    or all if there are fewer. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints and their likeness (``near_edited``), and the likeness to the next
    document (``near_next``). Null texts count as empty; a text without words has an empty
    fingerprint, which is like no other but an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    signed = docs.select("doc_id", text.alias("text")).withColumn("signed", signature(F.col("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    paired = with_next(signed, ["text", "signed"]).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), "signed", "next_signed", edited.alias("edited")
    )
    compared = paired.withColumn("edited_signed", signature(F.col("edited")))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signed")).alias("fingerprint"), as_text(F.col("edited_signed")).alias("edited_fingerprint"),
        likeness(F.col("signed"), F.col("edited_signed")).alias("near_edited"),
        likeness(F.col("signed"), F.col("next_signed")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents of the ``documents`` table."""
    return fingerprints(read(spark, folder, "documents"))
