"""Vectorised positional tokenizer, run per Arrow batch inside Spark tasks.

A token is a maximal run of ASCII letters, lower-cased after matching; its offset
is the 0-based code-point position of its first letter in the text. Spark has no
built-in that returns every match position, and computing the positions with a
window over exploded runs needs a shuffle of the whole corpus text by document.
A document is always whole inside one batch, so this helper builds each
document's postings in the task that already holds it: no shuffle at all.

The work is numpy over the UTF-8 bytes of a whole batch: letters are single
bytes, code-point positions come from a running count of UTF-8 lead bytes, and
term strings are cut from the compacted letter bytes without a per-token Python
loop. Grouping by (document, term) is Arrow's hash aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSTINGS_SCHEMA = (
    "term string, doc_id bigint, term_count bigint, tf double, offsets array<int>"
)

# Upper bound on the text bytes tokenised at once. The arrays take about 25 times as much memory.
_MAX_BATCH_BYTES = 2 << 20


def _text_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a batch, and each text's start/end byte positions."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buf = texts.buffers()[2]
    data = (
        np.frombuffer(data_buf, dtype=np.uint8)
        if data_buf is not None
        else np.zeros(0, dtype=np.uint8)
    )
    data = data[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def token_table(doc_ids: pa.Array, texts: pa.Array) -> pa.Table:
    """One row per token occurrence: (row, doc_id, offset, term), in text order."""
    data, bounds = _text_arrays(texts)
    n_bytes = len(data)
    letter = ((data >= 65) & (data <= 90)) | ((data >= 97) & (data <= 122))
    text_start = np.zeros(n_bytes + 1, dtype=bool)
    text_start[bounds[:-1]] = True
    starts_here = letter.copy()
    starts_here[1:] &= ~letter[:-1] | text_start[1:n_bytes]
    ends_here = letter.copy()
    ends_here[:-1] &= ~letter[1:] | text_start[1:n_bytes]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_here) + 1

    # Code points before each byte: UTF-8 lead bytes are those not of the form 10xxxxxx.
    lead = (data & 0xC0) != 0x80
    code_points_before = np.zeros(n_bytes + 1, dtype=np.int64)
    np.cumsum(lead, out=code_points_before[1:])
    row = np.searchsorted(bounds, starts, side="right") - 1
    offset = code_points_before[starts] - code_points_before[bounds[row]]

    letters = data[letter] | np.uint8(0x20)
    term_bounds = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=term_bounds[1:])
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(term_bounds), pa.py_buffer(letters.tobytes())
    )
    return pa.table(
        {
            "row": pa.array(row.astype(np.int32)),
            "doc_id": pa.array(doc_ids.to_numpy(zero_copy_only=False)[row]),
            "offset": pa.array(offset.astype(np.int32)),
            "term": terms,
        }
    )


def text_slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = _MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of at most ``max_bytes`` text bytes (whole rows)."""
    texts = batch.column(text_col)
    sizes = np.asarray(
        pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64
    )
    start, acc = 0, 0
    for i, size in enumerate(sizes):
        if acc and acc + size > max_bytes:
            yield batch.slice(start, i - start)
            start, acc = i, 0
        acc += size
    if start < batch.num_rows:
        yield batch.slice(start, batch.num_rows - start)


def postings_of_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Postings (term, doc_id, term_count, tf, offsets) of the documents of one batch."""
    tokens = token_table(doc_ids, texts)
    doc_len = np.bincount(tokens.column("row").to_numpy(), minlength=len(texts))
    grouped = tokens.group_by(["row", "term"], use_threads=False).aggregate(
        [("offset", "list"), ("offset", "count")]
    )
    rows = grouped.column("row").to_numpy()
    counts = grouped.column("offset_count").to_numpy().astype(np.int64)
    ids = doc_ids.to_numpy(zero_copy_only=False)[rows]
    return pa.RecordBatch.from_arrays(
        [
            grouped.column("term").combine_chunks().cast(pa.string()),
            pa.array(ids, type=pa.int64()),
            pa.array(counts),
            pa.array(counts / doc_len[rows]),
            grouped.column("offset_list").combine_chunks().cast(pa.list_(pa.int32())),
        ],
        names=["term", "doc_id", "term_count", "tf", "offsets"],
    )


def postings_batches(
    batches: Iterator[pa.RecordBatch], id_col: str = "doc_id", text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: document batches in, postings batches out."""
    for batch in batches:
        for piece in text_slices(batch, text_col):
            yield postings_of_batch(piece.column(id_col), piece.column(text_col))


PLACES_SCHEMA = "term string, doc_id bigint, offsets array<int>, places array<int>, followed_by array<string>"


def places_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: for each document and term, its offsets, word numbers (from 0) and next words, in text order."""
    for batch in batches:
        for piece in text_slices(batch, "text"):
            tokens = token_table(piece.column("doc_id"), piece.column("text"))
            rows = tokens.column("row").to_numpy()
            number = np.arange(len(rows)) - np.searchsorted(rows, rows)
            follower = np.where(np.append(np.diff(rows), 1) == 0, np.arange(1, len(rows) + 1), -1)
            follower = tokens.column("term").combine_chunks().take(pa.array(follower, mask=follower < 0))
            grouped = tokens.append_column("place", pa.array(number.astype(np.int32))).append_column("next", follower).group_by(
                ["row", "doc_id", "term"], use_threads=False
            ).aggregate([("offset", "list"), ("place", "list"), ("next", "list")])
            yield pa.RecordBatch.from_arrays(
                [
                    grouped.column("term").combine_chunks().cast(pa.string()), grouped.column("doc_id").combine_chunks(),
                    grouped.column("offset_list").combine_chunks().cast(pa.list_(pa.int32())),
                    grouped.column("place_list").combine_chunks().cast(pa.list_(pa.int32())),
                    grouped.column("next_list").combine_chunks().cast(pa.list_(pa.string())),
                ],
                names=["term", "doc_id", "offsets", "places", "followed_by"],
            )
