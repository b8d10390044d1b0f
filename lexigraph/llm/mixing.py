"""Mixing sources to target weights.

Each source is cut into blocks of documents by a hash. The blocks to use, some of them
twice, are drawn in a random order until the source's target is met. A splitting tree then
deals each source's exact number of draws to the output shards: every node draws from a
multivariate hypergeometric distribution how many of its blocks go left. So each shard is
a random sample of the whole mix, no two shards share a draw, and no row is moved to plan it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import read, stored

#: Weights of the sources in code point order (no source last), repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all input, and how often a document may be used.
TOTAL_SHARE, MAX_COPIES = 1.5, 2
#: Blocks a source is cut into: its share of the mix is met to about one part in so many.
BLOCKS = 1024
SHARDS = 32
#: A shard of more words than this is written in several parts, by a task each.
PART_WORDS = 20_000_000
SEED = 7

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight; what a source cannot take at ``most`` times its size goes to the others."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        left = total - targets[~open_].sum()
        targets[open_] = max(left, 0) * weights[open_] / weights[open_].sum()
        over = open_ & (targets > most * sizes)
        if not over.any():
            break
        targets[over] = most * sizes[over]
        open_ &= ~over
    return targets


def deal(quotas: np.ndarray, shards: int, seed: int = SEED) -> np.ndarray:
    """Split each source's number of draws over the shards; returns one row per source."""
    out = np.zeros((len(quotas), shards), dtype=np.int64)

    def split(left: int, right: int, counts: np.ndarray) -> None:
        if right - left == 1:
            out[:, left] = counts
            return
        middle = (left + right) // 2
        size = round(int(counts.sum()) * (middle - left) / (right - left))
        rng = np.random.default_rng([seed, left, right])
        taken = rng.multivariate_hypergeometric(counts, size, method="marginals")
        split(left, middle, taken)
        split(middle, right, counts - taken)

    split(0, shards, quotas.astype(np.int64))
    return out


def _block(doc_id: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), doc_id), n_blocks).cast("int")


def _draw(blocks: pd.DataFrame) -> pd.DataFrame:
    """Choose the draws of one source from the sizes of its blocks (at most ``BLOCKS`` rows)."""
    number, target, n_blocks = int(blocks.source_no.iloc[0]), blocks.target.iloc[0], int(blocks.n_blocks.iloc[0])
    sizes = np.zeros(n_blocks)
    sizes[blocks.block.to_numpy()] = blocks["size"].to_numpy()
    draws: list[list[int]] = [[] for _ in range(n_blocks)]
    drawn, rng = 0, np.random.default_rng([SEED, number])
    left = float(target)
    for _ in range(MAX_COPIES):
        order = rng.permutation(n_blocks)
        whole = sizes.sum() <= left
        skipped = []
        for block in order:
            if sizes[block] and (whole or sizes[block] <= left):
                draws[block].append(drawn)
                drawn, left = drawn + 1, left - sizes[block]
            elif sizes[block]:
                skipped.append(block)
        if not whole:
            nearest = min(skipped, key=lambda b: sizes[b], default=None)
            if nearest is not None and sizes[nearest] < 2 * left:  # a little too much is nearer than too little
                draws[nearest].append(drawn)
                drawn += 1
            break
    return pd.DataFrame({"source_no": [number], "draws": [draws], "n_draws": [drawn]})


def plan(docs: DataFrame) -> DataFrame:
    """Plan the mix of ``docs`` (``doc_id``, ``source``, ``size``): one row per source.

    Columns: ``source``, ``source_size``, ``target``, ``n_blocks``, ``draws`` (for each
    block the numbers of its draws) and ``bounds`` (the draw number at which each next
    shard begins). The sources are a short list that the driver holds, as it holds their
    weights; everything per document stays distributed.
    """
    spark = docs.sparkSession
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r["size"] or 0 for r in totals], dtype=float)
    weights = np.array([WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))], dtype=float)
    targets = target_sizes(sizes, weights, TOTAL_SHARE * sizes.sum(), MAX_COPIES)
    sources = spark.createDataFrame(
        [
            (i, r.source, int(sizes[i]), float(targets[i]), min(BLOCKS, r.n))
            for i, r in enumerate(totals)
        ],
        "source_no int, source string, source_size long, target double, n_blocks int",
    )
    blocks = (
        docs.join(sources, docs.source.eqNullSafe(sources.source))
        .groupBy("source_no", _block(docs.doc_id, F.col("n_blocks")).alias("block"), "target", "n_blocks")
        .agg(F.sum("size").alias("size"))
    )
    drawn = stored(
        blocks.groupBy("source_no").applyInPandas(_draw, "source_no int, draws array<array<int>>, n_draws int"), "mix"
    )
    quotas = np.zeros(len(totals), dtype=np.int64)
    for row in drawn.select("source_no", "n_draws").collect():
        quotas[row.source_no] = row.n_draws
    bounds = np.cumsum(deal(quotas, SHARDS), axis=1) if len(totals) else np.zeros((0, SHARDS))
    bounds = spark.createDataFrame(
        [(i, b.tolist()) for i, b in enumerate(bounds)], "source_no int, bounds array<long>"
    )
    return sources.join(drawn, "source_no").join(bounds, "source_no").drop("n_draws")


def _with_plan(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Add to each document the plan of its source and ``mix_draws``, the draws it is part of."""
    mix = mix.select([F.col(c).alias(f"mix_{c}") for c in mix.columns])
    joined = docs.join(mix, docs.source.eqNullSafe(mix.mix_source))
    block = _block(F.col("doc_id"), F.col("mix_n_blocks"))
    return joined.withColumn("mix_draws", F.get("mix_draws", block))


def _sized(docs: DataFrame) -> DataFrame:
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    return stored(docs.select("doc_id", "source", size.alias("size")), "sizes")


def mixture(docs: DataFrame) -> DataFrame:
    """How much of each document the mix uses.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``taken`` (``size`` times how often it is used), one row per input row. A null or
    blank text has size 0, and documents without a source form a source of their own.
    Rows with the same id are used together. The result depends only on the rows, not on
    their order.
    """
    sized = _sized(docs)
    return _with_plan(sized, plan(sized)).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.size("mix_draws") * F.col("size")).alias("taken"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are used, with their ``shard``, shuffled in each shard.

    Large shards come in several parts of random documents, each shuffled by itself, so that
    no task grows with the input.
    """
    mix = plan(_sized(docs))
    words = mix.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    parts = int(words // (SHARDS * PART_WORDS)) + 1
    drawn = _with_plan(docs, mix).withColumn("mix_draw", F.explode("mix_draws"))
    shard = F.size(F.filter("mix_bounds", lambda b: b <= F.col("mix_draw")))
    return (
        drawn.select(*[docs[c] for c in docs.columns if c != "shard"], shard.alias("shard"), "mix_draw")
        .repartitionById(SHARDS * parts, (F.col("shard") * parts + F.pmod(F.xxhash64("doc_id", "mix_draw"), F.lit(parts))).cast("int"))
        .sortWithinPartitions("shard", F.xxhash64(F.lit(SEED), "doc_id", "mix_draw"))
        .drop("mix_draw")
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of the ``documents`` table by the default source weights."""
    return mixture(read(spark, folder, "documents"))
