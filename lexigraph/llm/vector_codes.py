"""Compressing vectors to short codes: a small codebook for each part of the vector.

The codebooks are learned by Lloyd's rounds on two trees, one over the vector parts and one
over the entries of the codebook (dual-tree k-means, after Curtin 2017). Each tree node knows
the box around its members. Where the distance bounds between two nodes show that no entry
below one can be nearest to any part below the other, the pair is dropped unseen. A node
left with a single entry is assigned as a whole, by its stored sum. Only parts in leaves
that stay uncertain are compared one by one. All arithmetic is on whole numbers, so
results are the same however the vectors are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import look_up, read, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Vectors with a greater component could overflow the sums of squares.
LARGEST = 2**15
#: Vectors in one tree, and in one of its leaves.
TREE_VECTORS = 8192
LEAF_VECTORS = 32


@dataclass
class Tree:
    """A balanced tree over the rows of ``points``, which are in the order of its leaves.

    Level ``l`` has ``2**l`` nodes; node ``k`` holds the rows from ``k * n >> l`` on. ``low``,
    ``high`` and ``total`` have one row per node, level by level.
    """

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @property
    def levels(self) -> int:
        return len(self.low).bit_length()

    def starts(self, level: int) -> np.ndarray:
        return (np.arange(2**level + 1) * len(self.points)) >> level

    def nodes(self, level: int) -> slice:
        return slice(2**level - 1, 2 ** (level + 1) - 1)


def grow(points: np.ndarray, leaf: int) -> tuple[Tree, np.ndarray]:
    """Build a tree by halving nodes along their widest side; also return the rows' order in it."""
    n = len(points)
    order = np.arange(n)
    levels = max(1, (-(-n // leaf) - 1).bit_length() + 1)
    levels = min(levels, n.bit_length())
    low, high, total = [], [], []
    for level in range(levels):
        starts = (np.arange(2**level + 1) * n) >> level
        rows = points[order]
        low.append(np.minimum.reduceat(rows, starts[:-1]))
        high.append(np.maximum.reduceat(rows, starts[:-1]))
        total.append(np.add.reduceat(rows, starts[:-1]))
        if level < levels - 1:
            node = np.repeat(np.arange(2**level), np.diff(starts))
            widest = np.argmax(high[-1] - low[-1], axis=1)
            order = order[np.lexsort((rows[np.arange(n), widest[node]], node))]
    return Tree(points[order], *map(np.concatenate, (low, high, total))), order


def _bounds(tree: Tree, nodes: np.ndarray, entries: Tree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between members of tree nodes and of all entry nodes of a level."""
    low, high = tree.low[nodes][:, None], tree.high[nodes][:, None]
    entry_low, entry_high = entries.low[entries.nodes(level)][None], entries.high[entries.nodes(level)][None]
    gap = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
    reach = np.maximum(high - entry_low, entry_high - low)
    return (gap * gap).sum(axis=2), (reach * reach).sum(axis=2)


def _possible(tree: Tree, nodes: np.ndarray, above: np.ndarray, entries: Tree) -> np.ndarray:
    """Which entries (in the order of their tree) can be nearest to some member of each node.

    ``above`` says the same of the nodes' parents. The tree of entries is followed from its
    root, leaving out nodes that are further off than another is at most.
    """
    alive = np.ones((len(nodes), 1), dtype=bool)
    nearest = np.full(len(nodes), np.iinfo(np.int64).max)
    for level in range(entries.levels):
        if level:
            sizes = np.diff(entries.starts(level))
            alive = np.repeat(alive, 2, axis=1)
            alive &= np.logical_or.reduceat(above, np.cumsum(sizes) - sizes, axis=1)
        least, most = _bounds(tree, nodes, entries, level)
        nearest = np.minimum(nearest, np.where(alive, most, np.iinfo(np.int64).max).min(axis=1))
        alive &= least <= nearest[:, None]
    return np.repeat(alive, np.diff(entries.starts(entries.levels - 1)), axis=1) & above


def assign(tree: Tree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign every row of the tree to its nearest codebook entry, the first of equally near ones.

    Returns the entry of each row, and the sum and count of each entry's rows.
    """
    entries, order = grow(codebook, 1)
    k = len(codebook)
    chosen = np.full(len(tree.points), -1)
    sums, counts = np.zeros_like(codebook), np.zeros(k, dtype=np.int64)
    nodes, possible = np.zeros(1, dtype=np.int64), np.ones((1, k), dtype=bool)
    for level in range(tree.levels):
        starts = tree.starts(level)
        first = 2**level - 1
        possible = _possible(tree, first + nodes, possible, entries)
        sure = possible.sum(axis=1) == 1
        whole, entry = nodes[sure], order[np.argmax(possible[sure], axis=1)]
        sizes = starts[whole + 1] - starts[whole]
        np.add.at(sums, entry, tree.total[first + whole])
        np.add.at(counts, entry, sizes)
        chosen[_rows(starts[whole], sizes)] = np.repeat(entry, sizes)
        nodes, possible = nodes[~sure], possible[~sure]
        if level < tree.levels - 1:
            nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
            possible = np.repeat(possible, 2, axis=0)
    if len(nodes):
        rows = _rows(starts[nodes], starts[nodes + 1] - starts[nodes])
        points = tree.points[rows]
        # The square of the point itself is the same for all entries.
        entry = np.argmin((codebook * codebook).sum(axis=1) - 2 * (points @ codebook.T), axis=1)
        chosen[rows] = entry
        np.add.at(sums, entry, points)
        counts += np.bincount(entry, minlength=k)
    return chosen, sums, counts


def _rows(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All row numbers of the given ranges."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


_TREES = (
    "ids array<long>, labels array<long>, orders binary, points binary, low binary, high binary, total binary"
)


def _grown(vectors: DataFrame, width: int) -> DataFrame:
    """One row per ``TREE_VECTORS`` vectors: their ids and labels, and a tree over each of their parts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_VECTORS):
                some = batch.slice(first, TREE_VECTORS)
                numbers = some.column("numbers").flatten().to_numpy().reshape(-1, PARTS, width)
                trees, orders = zip(*(grow(np.ascontiguousarray(numbers[:, p]), LEAF_VECTORS) for p in range(PARTS)))
                stacks = {"orders": np.stack(orders).astype(np.int32), "points": np.stack([t.points for t in trees]).astype(np.int32)}
                for name in ("low", "high", "total"):
                    stacks[name] = np.stack([getattr(tree, name) for tree in trees])
                whole = pa.array([0, some.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(whole, pa.concat_arrays([some.column(c)])) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays(
                    lists + [pa.array([stack.tobytes()], pa.binary()) for stack in stacks.values()], ["ids", "labels", *stacks]
                )

    return vectors.mapInArrow(build, _TREES)


def _trees_of(row: dict, width: int) -> list[Tree]:
    """The trees over the parts of one stored row."""
    points = np.frombuffer(row["points"].as_buffer(), np.int32).reshape(PARTS, -1, width).astype(np.int64)
    nodes = [np.frombuffer(row[name].as_buffer(), np.int64).reshape(PARTS, -1, width) for name in ("low", "high", "total")]
    return [Tree(points[p], *(n[p] for n in nodes)) for p in range(PARTS)]


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: move every entry to the mean, rounded down, of the parts nearest to it."""
    width = codebooks.shape[2]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = np.zeros((PARTS, codebooks.shape[1], width + 1), dtype=np.int64)
        for row in _rows_of(batches):
            for p, tree in enumerate(_trees_of(row, width)):
                _, sums, counts = assign(tree, codebooks[p])
                gathered[p] += np.column_stack([sums, counts])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(gathered.size)), pa.array(gathered.ravel())], ["place", "value"]
        )

    places = trees.select("points", "low", "high", "total").mapInArrow(gather, "place long, value long")
    gathered = np.zeros(codebooks.shape[:2] + (width + 1,), dtype=np.int64)
    for row in places.groupBy("place").agg(F.sum("value").alias("value")).collect():  # one row per codebook number
        gathered.flat[row.place] = row.value
    sums, counts = gathered[:, :, :-1], gathered[:, :, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _coded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``row``, ``label``, ``code`` and ``error`` of every vector."""
    width = codebooks.shape[2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows_of(batches):
            ids = row["ids"].values
            orders = np.frombuffer(row["orders"].as_buffer(), np.int32).reshape(PARTS, -1)
            codes, errors = np.empty((len(ids), PARTS), np.uint8), np.zeros(len(ids), np.int64)
            for p, tree in enumerate(_trees_of(row, width)):
                chosen, _, _ = assign(tree, codebooks[p])
                codes[orders[p], p] = chosen
                errors[orders[p]] += ((tree.points - codebooks[p][chosen]) ** 2).sum(axis=1)
            digits = codes.tobytes().hex()
            written = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [ids, row["labels"].values, pa.array(written, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"]
            )

    return trees.mapInArrow(code, "vec_id long, label long, code string, error long")


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``numbers`` of the usable vectors, and the length of a part (0 if there are none)."""
    usable = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    ).where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)))
    length = usable.agg(F.min_by(F.size("vector"), "vec_id")).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    numbers = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    return usable.where(F.size("vector") == length).select("vec_id", "label", numbers.alias("numbers")), length // PARTS


def vector_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest codebook entry of each of its parts.

    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits per part) and ``error``
    (the squared distance between the vector and its code, in units of 1 / ``SCALE``) of every usable
    vector, and the codebooks: part by entry by component.

    The codebooks start from the vectors with the ``ENTRIES`` smallest ids (fewer if there are
    fewer vectors) and are improved ``ROUNDS`` times; an entry nearest to no part stays as it is.
    Vectors are left out if they are null or empty, if a component is null, not finite or
    beyond ``LARGEST``, or if their length is not that of the vector with the smallest id. Ids may
    repeat; which of several vectors with one id starts a codebook depends on their components.

    Only the codebooks and the sums for their next version pass through the Spark driver; their
    size is fixed. The trees are stored once and read again in every round.
    """
    numbers, width = _whole_numbers(vectors, id_col, vector_col, label_col)
    if not width:
        empty = numbers.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, 0), dtype=np.int64)
    first = numbers.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(ENTRIES).collect()
    codebooks = np.array([row.numbers for row in first], dtype=np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    trees = stored(_grown(numbers, width), "vector-trees")
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(trees, codebooks)
    return stored(_coded(trees, codebooks), "vector-codes"), codebooks


def coded_with_errors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``code`` and ``error`` of every usable vector, the total error of the vectors
    with its label (those without one count together) and a digest of the codebooks."""
    codes, codebooks = vector_codes(vectors)
    codes = codes.withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit("none")))
    totals = codes.groupBy("group").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return look_up(codes, totals, "group").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table."""
    return coded_with_errors(read(spark, folder, "embeddings"))
