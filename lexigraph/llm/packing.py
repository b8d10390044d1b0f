"""Packing documents into training sequences of several permitted lengths.

Within a group of documents the longest go first, each into the open sequence with the
least room that still holds it. If none does, a new sequence is opened, of the length that
costs least for each token that the documents still to come can fill it with. Finished
sequences shrink to the smallest length that holds their contents. As a check on choices
made one by one, each permitted length is also tried as the usual one for the whole group,
and the cheapest outcome counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.tables import read, stored

LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence besides its length, in tokens: a long sequence spares several short ones.
SEQUENCE_COST = 16
#: Each document is followed by one separator.
SEPARATOR = 1
#: Documents packed together, about; a task holds their ids and lengths only.
GROUP_DOCUMENTS = 20_000

WORD = r"[^\x20\x09-\x0D]+"


def _filled(room: int, ahead: int, counts: np.ndarray) -> int:
    """How much of ``room`` the coming items can fill, the largest first; bit ``s`` of ``ahead`` is set if some has size ``s``."""
    left = room
    while left and (fitting := ahead & ((1 << (left + 1)) - 1)):
        size = fitting.bit_length() - 1
        left -= size * min(int(counts[size]), left // size)
        ahead = fitting ^ (1 << size)
    return room - left


def _best_fit(sizes: np.ndarray, usual: int | None, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack descending ``sizes``, opening sequences of the ``usual`` length where the item allows.

    Without a usual length, each new sequence gets the length of the least cost per token.
    Returns each item's sequence and offset, and how much of each sequence is used.
    """
    counts = np.bincount(sizes, minlength=lengths[-1] + 1)
    ahead = sum(1 << int(size) for size in np.flatnonzero(counts))
    rooms: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    there = 0  # bit r is set while some open sequence has room r
    where, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    used: list[int] = []
    for i, size in enumerate(sizes.tolist()):
        counts[size] -= 1
        if not counts[size]:
            ahead ^= 1 << size
        fitting = there >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                there ^= 1 << room
        else:
            if usual is None:
                possible = [n for n in lengths if n >= size]
                room = min(possible, key=lambda n: (n + SEQUENCE_COST) / (size + _filled(n - size, ahead, counts)))
            else:
                room = next(n for n in lengths if n >= max(size, usual))
            chosen = len(used)
            used.append(0)
        where[i], offsets[i] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            rooms[room - size].append(chosen)
            there |= 1 << (room - size)
    return where, offsets, used


def pack_group(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack descending ``sizes`` at the least cost; returns each item's sequence and offset, and each sequence's length."""
    best = None
    for usual in (None, *lengths):
        where, offsets, used = _best_fit(sizes, usual, lengths)
        final = np.asarray(lengths)[np.searchsorted(lengths, used)]
        cost = int(final.sum()) + SEQUENCE_COST * len(final)
        if best is None or cost < best[0]:
            best = cost, where, offsets, final
    return best[1:]


def packed(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place every document of ``docs`` in a training sequence.

    A document's tokens are its words and a separator; one longer than the largest
    permitted length is cut into pieces of that length and a rest. Returns one row per
    piece: ``sequence_id``, ``sequence_length`` (one of ``lengths``), ``offset`` (where the
    piece begins in the sequence), ``doc_id``, ``first_word`` (where it begins in the
    document) and ``n_tokens``. Null and blank texts take up a separator. Repeated rows are
    placed once each.
    """
    lengths = tuple(sorted(lengths))
    words = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD))
    # Rows are numbered so that repeated ones, or ones without an id, are spread over all groups.
    sized = stored(
        docs.select("doc_id", (words + SEPARATOR).cast("long").alias("n_tokens"), F.monotonically_increasing_id().alias("row")), "sizes"
    )
    groups = F.lit(sized.count() // GROUP_DOCUMENTS + 1)
    sized = sized.withColumn("group", F.pmod(F.xxhash64("doc_id", "row"), groups)).drop("row")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        pieces = -(-group.n_tokens // lengths[-1])
        rows = group.loc[group.index.repeat(pieces)]
        rows = rows.assign(first_word=rows.groupby(level=0).cumcount() * lengths[-1])
        rows["n_tokens"] = np.minimum(rows.n_tokens - rows.first_word, lengths[-1])
        rows = rows.sort_values(["n_tokens", "doc_id", "first_word"], ascending=[False, True, True])
        where, offsets, final = pack_group(rows.n_tokens.to_numpy(), lengths)
        return pd.DataFrame({
            "sequence_id": (int(group["group"].iloc[0]) << 32) + where, "sequence_length": final[where],
            "offset": offsets, "doc_id": rows.doc_id.astype("Int64").to_numpy(),
            "first_word": rows.first_word.to_numpy(), "n_tokens": rows.n_tokens.to_numpy(),
        })

    return sized.groupBy("group").applyInPandas(
        pack, "sequence_id long, sequence_length int, offset int, doc_id long, first_word long, n_tokens int"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of the ``documents`` table."""
    return packed(read(spark, folder, "documents"))
