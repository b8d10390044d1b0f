"""Sharding by a k-d tree over document metadata.

The tree splits the corpus again and again at a weighted median, so shards come out near
equal in bytes while documents with like metadata (source, language, size) stay together.
Medians are found by histograms: one pass over narrow columns narrows every open node of a
level down to one of 4,096 cells, and the cell is cut finer until it no longer matters.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.tables import look_up, read, stored

SHARDS = 40
#: Bytes counted for a document besides its text.
OVERHEAD = 16
CELLS = 4096
#: A median may be off by this share of a shard's bytes.
TOLERANCE = 0.001
#: Sort keys of one text, apart only in the last bits, span this much.
TEXT_SPAN = 1 << 20
#: Documents numbered by one task, about.
ROWS_PER_BUCKET = 50_000
DIMENSIONS = ("source", "lang", "size")


@dataclass
class Node:
    """A part of the corpus that becomes ``shards`` shards, from ``first`` on."""

    first: int
    shards: int
    key: str = ""
    at: int = 0
    parts: list[Node] = field(default_factory=list)

    def leaves(self) -> list[Node]:
        return [leaf for part in self.parts for leaf in part.leaves()] if self.parts else [self]

    def column(self, value: Callable[[Node], Column]) -> Column:
        """``value`` of the leaf that a row belongs to, as an expression over the rows' keys."""
        if not self.parts:
            return value(self)
        left, right = self.parts
        return F.when(F.col(self.key) < self.at, left.column(value)).otherwise(right.column(value))


def _keys() -> dict[str, Column]:
    """A sort key for each dimension: 20 bits of metadata, 23 of the text's hash, 20 of the id's.

    Sources and languages have no order of their own and take that of their hashes. The
    text's hash keeps equal texts side by side, so they part only if they outweigh a
    shard, and then the id's hash says where.
    """

    def bits(value: Column, n: int) -> Column:
        return F.shiftrightunsigned(value, 64 - n)

    ties = F.shiftleft(bits(F.xxhash64("digest"), 23), 20) + bits(F.xxhash64("doc_id", "digest"), 20)
    size = F.least(F.log(F.col("group_size") + 1.0) * F.lit(2**20 / 44.0), F.lit(2**20 - 1)).cast("long")
    metadata = {"source": bits(F.xxhash64("source"), 20), "lang": bits(F.xxhash64("lang"), 20), "size": size}
    return {f"by_{d}": F.shiftleft(metadata[d], 43) + ties for d in DIMENSIONS}


def _step(search: dict) -> int:
    """Width of the cells of a search, which hold whole texts as long as there are several."""
    width = search["high"] - search["low"]
    if width > TEXT_SPAN:
        return -(-width // (CELLS * TEXT_SPAN)) * TEXT_SPAN
    return -(-width // CELLS)


def _choose_dimensions(rows: DataFrame, root: Node, widths: dict[str, float]) -> dict[int, tuple[str, int, int, int]]:
    """For every open node: its widest dimension, the ends of its keys there, and its bytes."""
    found = rows.groupBy(root.column(lambda n: F.lit(n.first)).alias("node")).agg(
        F.sum("size").alias("bytes"),
        *[F.min(f"by_{d}").alias(f"low_{d}") for d in DIMENSIONS],
        *[F.max(f"by_{d}").alias(f"high_{d}") for d in DIMENSIONS],
    )
    chosen = {}
    for row in found.collect():
        spread = {d: (row[f"high_{d}"] >> 43) - (row[f"low_{d}"] >> 43) for d in DIMENSIONS}
        for d in DIMENSIONS:
            widths.setdefault(d, max(spread[d], 1))
        widest = max(DIMENSIONS, key=lambda d: spread[d] / widths[d])
        chosen[row.node] = (f"by_{widest}", row[f"low_{widest}"] // TEXT_SPAN * TEXT_SPAN, row[f"high_{widest}"] + 1, row.bytes)
    return chosen


def place_groups(groups: DataFrame, shards: int) -> tuple[DataFrame, list[int]]:
    """Give every large group of equal texts a shard of its own choice: the emptiest one, the largest group first.

    ``groups`` has the ``bytes`` of each ``digest``. A group is large if splitting it could be
    needed to make shards equal within ``TOLERANCE``, so there are at most ``shards`` / ``TOLERANCE``
    of them. Groups that outweigh a shard are not placed, as they have to be split. Returns
    ``digest`` and ``fixed``, the shard, and the bytes that each shard has left.
    """
    share = (groups.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]) / shards
    large = groups.where((F.col("bytes") > TOLERANCE * share) & (F.col("bytes") <= share)).select("digest", "bytes").collect()
    room = [(-share, shard) for shard in range(shards)]
    placed = []
    for group in sorted(large, key=lambda g: (-g.bytes, g.digest)):
        left, shard = heapq.heappop(room)
        placed.append((group.digest, shard))
        heapq.heappush(room, (left + group.bytes, shard))
    left = [max(0, round(-r)) for r, _ in sorted(room, key=lambda r: r[1])]
    return groups.sparkSession.createDataFrame(placed, "digest long, fixed int"), left


def build_tree(rows: DataFrame, shards: int, room: list[int] | None = None) -> Node:
    """Split ``rows`` (``size`` and the keys) into ``shards`` leaves, in proportion to their ``room`` (equal if not given)."""
    room = room if room and sum(room) else [1] * shards
    root, widths = Node(0, shards), {}
    while open_nodes := [n for n in root.leaves() if n.shards > 1]:
        chosen = _choose_dimensions(rows, root, widths)
        search = {}
        for node in open_nodes:
            key, low, high, size = chosen.get(node.first, (f"by_{DIMENSIONS[0]}", 0, 1, 0))
            middle = node.first + node.shards // 2
            left, right = sum(room[node.first : middle]), sum(room[middle : node.first + node.shards])
            search[node.first] = {
                "key": key, "low": low, "high": high, "below": 0,
                "goal": size * left / max(left + right, 1), "error": TOLERANCE * sum(room) / shards,
            }
        ready: dict[int, int] = {}
        while search:
            def cell(node: Node) -> Column:
                s = search.get(node.first)
                if s is None:
                    return F.lit(None).cast("struct<node:int,cell:long>")
                step = _step(s)
                inside = F.col(s["key"]).between(s["low"], s["high"] - 1)
                place = F.expr(f"({s['key']} - {s['low']}L) div {step}L")
                return F.when(inside, F.struct(F.lit(node.first).alias("node"), place.alias("cell")))

            cells = rows.select(root.column(cell).alias("at"), "size").where("at is not null")
            histogram: dict[int, list[tuple[int, int]]] = {n: [] for n in search}
            for row in cells.groupBy("at.node", "at.cell").agg(F.sum("size").alias("bytes")).collect():
                histogram[row.node].append((row.cell, row.bytes))
            for first, s in list(search.items()):
                step = _step(s)
                low, high, weight = s["low"], s["low"] + step, 0
                for place, size in sorted(histogram[first]):
                    low, weight = s["low"] + place * step, size
                    high = low + step
                    if s["below"] + size > s["goal"]:
                        break
                    s["below"] += size
                    low, weight = high, 0
                if weight <= s["error"] or step == 1:
                    ready[first] = high if s["below"] + weight / 2 < s["goal"] else low
                    del search[first]
                else:
                    s["low"], s["high"] = low, high
        for node in open_nodes:
            left = node.shards // 2
            node.key, node.at = chosen.get(node.first, (f"by_{DIMENSIONS[0]}",))[0], ready[node.first]
            node.parts = [Node(node.first, left), Node(node.first + left, node.shards - left)]
    return root


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, plus 16), ``text_crc32``,
    ``shard`` and ``slot``, which numbers the documents of a shard from 0 without gaps.
    A null text counts as empty; null metadata is a value like any other. Equal texts
    share a shard unless they outweigh one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = stored(
        docs.select(
            "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("digest"), "source", "lang",
        ),
        "sizes",
    )
    # Copies of a text may carry different metadata; all take the smallest, to stay together.
    groups = narrow.groupBy("digest").agg(
        F.min("source").alias("source"), F.min("lang").alias("lang"), F.max("size").alias("group_size"),
        F.sum("size").alias("bytes"), F.count("*").alias("n"),
    )
    groups = stored(groups, "groups")
    fixed, room = place_groups(groups, shards)
    rows = look_up(narrow.drop("source", "lang"), groups, "digest").join(F.broadcast(fixed), "digest", "left")
    rows = stored(rows.select("doc_id", "size", "text_crc32", "fixed", *[c.alias(k) for k, c in _keys().items()]), "keys")
    tree = build_tree(rows.where("fixed is null"), shards, room)

    buckets = rows.count() // (shards * ROWS_PER_BUCKET) + 1
    placed = rows.select(
        "doc_id", "size", "text_crc32", F.coalesce("fixed", tree.column(lambda n: F.lit(n.first))).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).alias("bucket"),
    )
    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("number", number)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard all documents of the ``documents`` table so that bytes are near equal."""
    return sharded(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
