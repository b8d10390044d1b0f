"""Passages that repeat themselves over and over: maximal periodic runs of words.

A run is a stretch of words in which the word one period further on is always the same,
such as a chorus, a stuck template or a generated loop. Runs are found with the suffix
automaton of the words, whose suffix links form a tree. Appending a word marks the path
from its state to the root as seen "now", as the access operation of a link-cut tree does
(Sleator and Tarjan, 1983): the path falls into segments that share an older end position.
If the distance to it is no longer than the segment's longest word sequence, that sequence
and its older copy touch, which makes a square; the longest such stretch is the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm import wordhash

#: A run holds its period at least so many times, and at least so many words.
REPEATS = 4
RUN_WORDS = 6


def _suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of every prefix. State 1 is the empty sequence."""
    steps, link, longest = [{}, {}], [0, 0], [0, 0]
    ends, last = [], 1
    for word in words:
        state = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at:
            target = steps[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(steps)
                steps.append(steps[target].copy())
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        ends.append(state)
        last = state
    return link, longest, ends


class LastSeen:
    """A tree whose root paths are marked again and again, each path node knowing its last mark.

    Nodes marked last by the same call lie on one path. Such a path is kept as a splay tree
    ordered by depth, whose root holds the mark; ``parent`` of that root leads to the tree
    node above the path. Marking takes logarithmic time on average, however deep the tree.
    """

    def __init__(self, parent: list[int]) -> None:
        self.parent = list(parent)
        self.above = [0] * len(parent)
        self.below = [0] * len(parent)
        self.mark = [0] * len(parent)

    def _lift(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        parent, above, below = self.parent, self.above, self.below

        def rotate(x: int, p: int) -> None:
            g = parent[p]
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
            else:
                self.mark[x] = self.mark[p]
            if above[p] == x:
                moved = above[p] = below[x]
                below[x] = p
            else:
                moved = below[p] = above[x]
                above[x] = p
            if moved:
                parent[moved] = p
            parent[p], parent[x] = x, g

        while True:
            p = parent[node]
            if not p or (above[p] != node and below[p] != node):
                return
            g = parent[p]
            if g and (above[g] == p or below[g] == p):
                if (above[p] == node) == (above[g] == p):
                    rotate(p, g)
                else:
                    rotate(node, p)
                    p = g
            rotate(node, p)

    def touch(self, node: int, mark: int) -> list[tuple[int, int]]:
        """Mark the path from ``node`` to the root; return its segments before: deepest node and old mark."""
        segments, lower, at = [], 0, node
        while at:
            self._lift(at)
            old = self.mark[at]
            if self.below[at]:
                self.mark[self.below[at]] = old
            if old:
                segments.append((at, old))
            self.below[at] = lower
            lower, at = at, self.parent[at]
        self._lift(node)
        self.mark[node] = mark
        return segments


def runs_of(words: list, repeats: int = REPEATS, run_words: int = RUN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run in a sequence of words, by start, then period."""
    link, longest, ends = _suffix_automaton(words)
    seen = LastSeen(link)
    found = {}
    for end, state in enumerate(ends, 1):
        for deepest, before in seen.touch(state, end):
            period, shared = end - before, longest[deepest]
            if shared >= (repeats - 1) * period and shared + period >= run_words:
                found[end - shared - period, period] = end
    return sorted((start, end - start, period) for (start, period), end in found.items())


def _repetitive_stretches(block: wordhash.Block, repeats: int, run_words: int) -> list[tuple[int, int, int]]:
    """(text, first word, end) of the only stretches of a block's texts that can hold a run.

    Every word sequence of length ``n`` that begins in a run, and ends in it, occurs in it
    twice. So does every one in a stretch between sequences that occur once, and so on,
    until no stretch gets shorter. Most texts have none left.
    """
    n = min(max(run_words, repeats * q) - 2 * q + 1 for q in range(1, run_words + 1))
    starts, ends = block.words()
    text = block.text_of(starts)
    grams = wordhash.gram_hashes(block.hashes(starts, ends), n)
    at = np.flatnonzero(text[: len(grams)] == text[n - 1 :]) if len(grams) else np.empty(0, np.int64)
    group = text[at]
    stretches = None
    while len(at) and stretches != (len(at), int(group[-1])):
        stretches = len(at), int(group[-1])
        order = np.lexsort((grams[at], group))
        same = (np.diff(grams[at][order]) == 0) & (np.diff(group[order]) == 0)
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        at = at[repeated]
        group = np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(text[at], prepend=-1) != 0))
    if not len(at):
        return []
    first = np.searchsorted(text, np.arange(len(block)))
    bounds = np.flatnonzero(np.diff(group, prepend=-1))
    opens, closes = at[bounds], at[np.append(bounds[1:], len(at)) - 1] + n
    return [(int(t), int(a), int(b)) for t, a, b in zip(text[opens], opens - first[text[opens]], closes - first[text[opens]])]


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeats: int = REPEATS, run_words: int = RUN_WORDS
) -> DataFrame:
    """Find the periodic runs of every text, and the text without their repetitions.

    Returns one row per input row: ``doc_id``, ``runs`` (an array of ``start``, ``length``
    and ``period``, counted in words from 0, ordered by start, then period) and
    ``collapsed``, the words joined by one space, without those that repeat the first
    period of a run. Words are separated by ASCII white space. A run holds its smallest
    period at least ``repeats`` (two or more) times, has at least ``run_words`` words and
    cannot be extended on either side. Runs may overlap.

    A null or blank text has no runs and collapses to the empty text. Ids may be null or
    repeated; other columns are not read. A text is worked on in memory, as a whole, by the task
    that reads it: nothing is shuffled.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for block in wordhash.blocks(texts):
                words = [(texts[block.first + i].as_py() or "").encode().split() for i in range(len(block))]
                runs = [[] for _ in words]
                for text, first, end in _repetitive_stretches(block, repeats, run_words):
                    runs[text] += [
                        (first + start, length, period)
                        for start, length, period in runs_of(words[text][first:end], repeats, run_words)
                    ]
                collapsed = []
                for text_words, text_runs in zip(words, runs):
                    if text_runs:
                        text_runs.sort()
                        keep = np.ones(len(text_words), dtype=bool)
                        for start, length, period in text_runs:
                            keep[start + period : start + length] = False
                        text_words = [text_words[i] for i in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(text_words).decode())
                found = [[dict(zip(("start", "length", "period"), run)) for run in text_runs] for text_runs in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(found, pa.list_(run_type)), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with digests of all its runs and of its collapsed text.

    The run with the greatest ratio of length to period counts (of equal ones the first to
    start, then the one of the smallest period); its columns are null where a text has no run.
    """
    found = periodic_runs(docs)
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    best = F.aggregate("runs", F.try_element_at("runs", F.lit(1)), more)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
