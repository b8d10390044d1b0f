"""Quality rules on repetition: how much of a text lies in repeated word sequences and lines.

All measures come from rolling hashes over the words of many texts at once, so whole
texts are measured, however long, in time proportional to their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import wordhash
from lexigraph.llm.tables import read

#: Largest share of a text's characters that may lie in copies of earlier sequences of so
#: many words (published thresholds of the Gopher corpus, Rae et al., 2021, table A1).
MAX_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters that may lie in lines equal to an earlier line.
MAX_REPEATED_LINES = 0.20
MIN_WORDS = 20
#: Window, in words, and largest percentage of words in windows that occur twice or more.
WINDOW, MAX_WINDOW_PERCENT = 8, 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = ["dup_line_share", *[f"dup_{n}gram_share" for n in MAX_REPEATED]]


def _keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text; of a single long text, whole ones."""
    if len(text) and text[0] == text[-1]:
        return hashes
    return (text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _covered(text: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word lies in a repeated ``n``-word sequence of its text, and in a later copy of one."""
    grams = wordhash.gram_hashes(words, n)
    whole = np.flatnonzero(text[: len(grams)] == text[n - 1 :]) if len(grams) else np.empty(0, np.int64)
    keys = _keys(text[whole], grams[whole])
    repeated = _repeated(keys)
    starts, keys = whole[repeated], keys[repeated]
    later = np.ones(len(starts), dtype=bool)
    later[np.unique(keys, return_index=True)[1]] = False
    covered = []
    for chosen in (starts, starts[later]):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        steps[chosen] += 1
        steps[chosen + n] -= 1
        covered.append(np.cumsum(steps[:-1]) > 0)
    return covered[0], covered[1]


def _measure(block: wordhash.Block) -> dict[str, np.ndarray]:
    n = len(block)
    points = block.code_points()
    starts, ends = block.words()
    text, words = block.text_of(starts), block.hashes(starts, ends)
    chars = points[ends] - points[starts]
    out = {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": np.bincount(text, chars, n).astype(np.int64),
        "n_symbols": np.bincount(block.text_of(np.flatnonzero(_SYMBOL[block.data])), minlength=n),
    }
    total = np.maximum(out["word_chars"], 1)

    line_starts, line_ends = block.spans(block.data != 10)
    first_word = np.searchsorted(starts, line_starts)
    worded = first_word < np.searchsorted(starts, line_ends)
    line_starts, line_ends, first_word = line_starts[worded], line_ends[worded], first_word[worded]
    owner = block.text_of(line_starts)
    keys = _keys(owner, block.hashes(line_starts, line_ends))
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(owner[again], minlength=n)
    sums = np.concatenate([[0], np.cumsum(chars)])
    in_line = sums[np.searchsorted(starts, line_ends)] - sums[first_word]
    out["dup_line_share"] = np.bincount(owner[again], in_line[again], n) / total

    for size in MAX_REPEATED:
        covered, copied = _covered(text, words, size)
        out[f"dup_{size}gram_share"] = np.bincount(text[copied], chars[copied], n) / total
        if size == WINDOW:
            out["n_repeat_words"] = np.bincount(text[covered], minlength=n)
    return out


def repetition(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add repetition measures and a verdict to each row of ``docs``; the text column is dropped.

    Added columns: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in 8-word windows found twice or more), the shares of characters in repeated
    lines and word sequences, ``base_failed`` (too few words, or too many of them in
    repeated windows) and ``kept`` (neither that, nor any share above its limit).

    A null text counts as empty; a text without words has zero measures and fails. Other
    columns of ``docs`` pass through, except those named like an added column, which the
    added column replaces.
    """
    added = [*_COUNTS, *_SHARES, "base_failed", "kept"]
    passed = [c for c in docs.columns if c not in added and c != text_col]
    docs = docs.select(*[F.col(f"`{c}`") for c in passed], F.col(f"`{text_col}`").cast("string").alias(text_col))
    schema = docs.drop(text_col).schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    for name in _SHARES:
        schema = schema.add(name, "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure(b) for b in wordhash.blocks(batch.column(text_col))]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in passed]
                    + [pa.array(np.concatenate([p[c] for p in parts])) for c in _COUNTS + _SHARES],
                    passed + _COUNTS + _SHARES,
                )

    measured = docs.mapInArrow(measure, schema)
    repeats = F.col("dup_line_share") > MAX_REPEATED_LINES
    for n, share in MAX_REPEATED.items():
        repeats = repeats | (F.col(f"dup_{n}gram_share") > share)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document of the ``documents`` table."""
    measured = repetition(read(spark, folder, "documents").select("doc_id", "text"))
    return measured.select("doc_id", *_COUNTS, "base_failed", "kept", *_SHARES)


def keep_good(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass the quality rules, with their columns as they are."""
    copied = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    return repetition(copied).where("kept").select("row.*")
