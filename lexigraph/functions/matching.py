"""Find and score the documents that hold all terms of a query, inside Spark tasks.

A task gets the posting lists of one slice of the documents and then a stream of queries.
Listing every match as a row, to be joined and sorted by Spark, takes rows in proportion
to queries times documents. Here matches stay numpy arrays, and only what is asked for
leaves the task: the best few of each query with the number of all, or every match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: What a row that is dealt to a task holds; posting lists, ranks and labels come before the queries.
LIST, RANKS, LABEL, QUERY = 0, 1, 2, 3
PACKED_SCHEMA = "term string, slice int, docs array<bigint>, tfs array<double>"
LABELS_SCHEMA = "sig_id bigint, labels array<string>, counts array<bigint>"
BEST_SCHEMA = "sig_id bigint, n_matches bigint, docs array<bigint>, scores array<double>"
_ROWS_OUT = 50_000
_PLACES_BYTES = 64 << 20


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def packed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: postings (term, doc_id, tf, slice) of a batch as one list for each term and slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        terms = batch.column("term").dictionary_encode()
        codes, slices = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64), batch.column("slice").to_numpy()
        key = codes * (int(slices.max()) + 1) + slices
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        bounds = np.append(first, len(order))
        yield pa.RecordBatch.from_arrays(
            [
                terms.dictionary.take(pa.array(codes[order[first]])), pa.array(slices[order[first]]),
                _lists(bounds, batch.column("doc_id").to_numpy()[order]),
                _lists(bounds, batch.column("tf").to_numpy(zero_copy_only=False)[order]),
            ],
            ["term", "slice", "docs", "tfs"],
        )


class DocumentSlice:
    """The posting lists and ranks of one slice of the documents, which are numbered by ascending id."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        kinds = np.concatenate([b.column("kind").to_numpy() for b in batches] or [np.empty(0, np.int32)])
        terms = [term for b in batches for term in b.column("term").to_pylist()]
        sizes = np.concatenate([b.column("docs").value_lengths().to_numpy() for b in batches] or [np.empty(0, np.int32)])
        docs = np.concatenate([b.column("docs").flatten().to_numpy() for b in batches] or [np.empty(0, np.int64)])
        values = np.concatenate([b.column("tfs").flatten().to_numpy(zero_copy_only=False) for b in batches] or [np.empty(0)])
        self.idfs = dict(zip(terms, (idf for b in batches for idf in b.column("idf").to_pylist())))
        batches.clear()
        self.ids = np.unique(docs)
        docs = np.searchsorted(self.ids, docs).astype(np.int32)
        ends = np.cumsum(sizes, dtype=np.int64)
        self.ranks = np.zeros(len(self.ids))
        parts: dict[str, list[slice]] = {}
        labelled: dict[str, list[slice]] = {}
        for kind, term, end, size in zip(kinds.tolist(), terms, ends.tolist(), sizes.tolist()):
            if kind == RANKS:
                self.ranks[docs[end - size:end]] = np.nan_to_num(values[end - size:end])
            else:
                (parts if kind == LIST else labelled).setdefault(term, []).append(slice(end - size, end))
        self._docs, self._tfs, self._parts = docs, values, parts
        self.sizes = {term: sum(p.stop - p.start for p in found) for term, found in parts.items()}
        n_kept = max(16, _PLACES_BYTES // (4 * len(self.ids) + 1))
        self.places = lru_cache(min(n_kept, 100_000))(self._places)
        self.labels = sorted(labelled)
        self._number_labels(labelled)

    def _number_labels(self, labelled: dict[str, list[slice]]) -> None:
        """Set the numbers of each document's labels, which follow the order of their names."""
        rows = [(i, p) for i, label in enumerate(self.labels) for p in labelled[label]]
        docs = np.concatenate([self._docs[p] for _, p in rows] or [np.empty(0, np.int32)])
        numbers = np.repeat(np.array([i for i, _ in rows], np.int32), [p.stop - p.start for _, p in rows])
        self._labels_of = numbers[np.argsort(docs, kind="stable")]
        self._first_label = np.append(0, np.cumsum(np.bincount(docs, minlength=len(self.ids))))
        self.parted = np.array([self._tfs[labelled[label][0].start] > 0 for label in self.labels], bool)

    def label_counts(self, docs: np.ndarray) -> np.ndarray:
        """How many of ``docs`` carry each label."""
        first = self._first_label[docs]
        n = self._first_label[docs + 1] - first
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self._labels_of[places], minlength=len(self.labels))

    def postings(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold the term, ascending, and its frequency in each."""
        parts = self._parts[term]
        if len(parts) > 1:
            docs, tfs = (np.concatenate([of[p] for p in parts]) for of in (self._docs, self._tfs))
        else:
            docs, tfs = self._docs[parts[0]], self._tfs[parts[0]]
        if len(docs) > 1 and (docs[1:] < docs[:-1]).any():
            order = np.argsort(docs, kind="stable")
            docs, tfs = docs[order], tfs[order]
        return docs, tfs

    def _places(self, term: str) -> tuple[np.ndarray, np.ndarray]:
        """For every document the place of its posting of the term, from 1, or 0 without one; and the frequencies."""
        docs, tfs = self.postings(term)
        places = np.zeros(len(self.ids), np.int32)
        places[docs] = np.arange(1, len(docs) + 1, dtype=np.int32)
        return places, tfs

    def matches(self, terms: list[str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Documents that hold all ``terms``, ascending, and each term's frequency in them."""
        if not all(term in self.sizes for term in terms):
            return np.empty(0, np.int32), {}
        rarest, *others = sorted(terms, key=self.sizes.__getitem__)
        docs, tfs = self.postings(rarest)
        found = {rarest: tfs}
        for term in others:
            places, tfs = self.places(term)
            at = places[docs]
            held = np.flatnonzero(at)
            if len(held) < len(at):
                docs, at = docs[held], at[held]
                found = {t: f[held] for t, f in found.items()}
            if not len(docs):
                return docs, {}
            found[term] = tfs[at - 1]
        return docs, found


def cosines(found: dict[str, np.ndarray], weights: dict[str, tuple[float, float]]) -> np.ndarray:
    """Cosine of a query with each of its matches; ``weights`` has the query's weight and the idf of each term."""
    dot = d2 = q2 = 0.0
    for term, tfs in found.items():
        q, idf = weights[term]
        d = tfs * idf
        dot, d2, q2 = dot + q * d, d2 + d * d, q2 + q * q
    if len(found) == 1:
        return (d2 > 0).astype(float) * (q2 > 0)
    lengths = np.sqrt(q2) * np.sqrt(d2)
    return np.minimum(np.divide(dot, lengths, out=np.zeros(len(d2)), where=lengths > 0), 1.0)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores rounded to 9 decimals, equal ones in their present order."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        # Rounding moves a score by half a unit at most, so nothing below this limit can be among the best.
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 2e-9)
    return kept[np.argsort(-np.floor(scores[kept] * 1e9 + 0.5), kind="stable")[:k]]


def _queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[DocumentSlice, pa.RecordBatch]]:
    """Each batch of queries, with the slice made of all lists that came before."""
    waiting, documents = [], None
    for batch in batches:
        n_lists = int(np.searchsorted(batch.column("kind").to_numpy(), QUERY))
        if n_lists:
            waiting.append(batch.slice(0, n_lists))
        if n_lists < batch.num_rows:
            documents = documents or DocumentSlice(waiting)
            yield documents, batch.slice(n_lists)


def _matched(documents: DocumentSlice, signature: str) -> tuple[np.ndarray, dict[str, np.ndarray], dict[str, tuple[float, float]]]:
    """``matches`` of a signature's terms, and the weight in the query and the idf of each term where there are any."""
    counts = Counter(signature.split(" "))
    at, found = documents.matches(list(counts))
    return at, found, {term: (counts[term] * documents.idfs[term], documents.idfs[term]) for term in found}


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: for each query with matches in the slice their number."""
    for documents, batch in _queries(batches):
        counts = [len(documents.matches(list(set(signature.split(" "))))[0]) for signature in batch.column("sig").to_pylist()]
        counted = pa.RecordBatch.from_arrays([batch.column("sig_id"), pa.array(counts, pa.int64())], ["sig_id", "n_matches"])
        yield counted.filter(pa.array(np.array(counts) > 0))


def best_batches(k: int, w_text: float, w_rank: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: for each query with matches in the slice their number and the best ``k``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, batch in _queries(batches):
            ids, counts, docs, scores = [], [], [], []
            for sig_id, signature in zip(batch.column("sig_id").to_pylist(), batch.column("sig").to_pylist()):
                at, found, weights = _matched(documents, signature)
                if len(at):
                    score = w_text * cosines(found, weights) + w_rank * documents.ranks[at]
                    top = best(score, k)
                    ids.append(sig_id)
                    counts.append(len(at))
                    docs.append(documents.ids[at[top]])
                    scores.append(score[top])
            if ids:
                bounds = np.append(0, np.cumsum([len(d) for d in docs]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(counts), _lists(bounds, np.concatenate(docs)), _lists(bounds, np.concatenate(scores))],
                    ["sig_id", "n_matches", "docs", "scores"],
                )

    return answer


def label_batches(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: for each query the ``k`` labels that most of its matches carry, ties by name, and all parted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, batch in _queries(batches):
            ids, labels, counts = [], [], []
            for sig_id, signature in zip(batch.column("sig_id").to_pylist(), batch.column("sig").to_pylist()):
                at, _ = documents.matches(list(set(signature.split(" "))))
                if len(at):
                    n = documents.label_counts(at)
                    found = np.flatnonzero(n)
                    if len(found) > k:
                        least = np.partition(n[found], len(found) - k)[len(found) - k]
                        top = found[n[found] >= least]
                        top = top[np.argsort(-n[top], kind="stable")[:k]]
                        found = np.union1d(top, found[documents.parted[found]])
                    if len(found):
                        ids.append(sig_id)
                        labels.append(found)
                        counts.append(n[found])
            if ids:
                bounds = pa.array(np.append(0, np.cumsum([len(n) for n in counts])).astype(np.int32))
                names = pa.array(documents.labels, pa.string()).take(pa.array(np.concatenate(labels)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(bounds, names), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(counts)))],
                    ["sig_id", "labels", "counts"],
                )

    return count


def match_batches(by_term: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: every match of each query, repeated for all ids in ``asked``.

    Rows are (id, doc_id, cosine, rank), or with ``by_term`` (id, doc_id, term, q_weight, d_weight).
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, batch in _queries(batches):
            asked = batch.column("asked")
            ids, ends = asked.flatten(), np.cumsum(asked.value_lengths().to_numpy())
            waiting, n_rows = [], 0

            def rows() -> pa.RecordBatch:
                columns = [np.concatenate(c) for c in zip(*waiting)]
                if by_term:
                    names = ["id", "doc_id", "term", "q_weight", "d_weight"]
                    terms = pa.array(all_terms, pa.string()).take(pa.array(columns[2]))
                    return pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0])), pa.array(columns[1]), terms, *map(pa.array, columns[3:])], names)
                return pa.RecordBatch.from_arrays([ids.take(pa.array(columns[0])), *map(pa.array, columns[1:])], ["id", "doc_id", "cosine", "rank"])

            all_terms: list[str] = []
            start = 0
            for end, signature in zip(ends.tolist(), batch.column("sig").to_pylist()):
                at, found, weights = _matched(documents, signature)
                if len(at):
                    docs = documents.ids[at]
                    if by_term:
                        parts = []
                        for term, tfs in found.items():
                            q, idf = weights[term]
                            parts.append((docs, np.full(len(at), len(all_terms)), np.full(len(at), float(q)), tfs * idf))
                            all_terms.append(term)
                    else:
                        parts = [(docs, cosines(found, weights), documents.ranks[at])]
                    for i in range(start, end):
                        for part in parts:
                            waiting.append((np.full(len(at), i), *part))
                            n_rows += len(at)
                            if n_rows >= _ROWS_OUT:
                                yield rows()
                                waiting, n_rows = [], 0
                start = end
            if waiting:
                yield rows()

    return answer
