"""Periodic runs, SimHash groups and vector codes against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from odd_documents import odd_rows, sentence

from lexigraph.llm import periodic_runs, simhash, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, repeats=4, run_words=6):
    """All maximal runs by comparing the words with themselves at every distance."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            smaller = any(run[d:] == run[:-d] for d in range(1, q))
            if len(run) >= max(run_words, repeats * q) and not smaller:
                found.append((start, len(run), q))
            start = max(end, start) + 1
    return sorted(found)


def looping_words(rng, n):
    """Words of a small vocabulary, with loops, made up for the test."""
    words = []
    while len(words) < n:
        loop = [rng.choice("abc") for _ in range(rng.randint(1, 6))]
        words += (loop * 9)[: rng.randint(1, 40)] if rng.random() < 0.4 else [rng.choice("abcdefghé")]
    return words


def test_runs_equal_comparison_at_every_distance():
    rng = random.Random(4)
    for _ in range(400):
        words = looping_words(rng, rng.randint(0, 70))
        for repeats, run_words in ((4, 6), (2, 2), (3, 5)):
            assert periodic_runs.runs_of(words, repeats, run_words) == plain_runs(words, repeats, run_words)


def test_run_report_matches_plain_version(spark, odd_docs, no_docs):
    rng = random.Random(5)
    texts = [r[1] for r in odd_rows()] + [" ".join(looping_words(rng, rng.randint(1, 300))) for _ in range(150)]
    texts += ["la " * 30_000, "one two\tthree\n" * 5, "a b " * 4 + "x " + "c d " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [(0, 30_000, 1)] if text == "la " * 30_000 else plain_runs(words) if len(words) < 5000 else []
        kept = [True] * len(words)
        for start, length, period in runs:
            kept[start + period : start + length] = [False] * (length - period)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        r = rows[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        collapsed = " ".join(w for w, k in zip(words, kept) if k)
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert periodic_runs.run_report(odd_docs).count() == len(odd_rows())
    assert periodic_runs.run_report(no_docs).count() == 0


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_covering_tables_miss_no_pair():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert all(any(all(not m >> b & 1 for b in bits) for m in masks) for bits in itertools.combinations(range(64), radius))


def components_of(numbers):
    low = list(range(len(numbers)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(numbers)), 2):
            if low[a] != low[b] and (numbers[a] ^ numbers[b]).bit_count() <= 2:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_simhash_components_match_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = [r[1] for r in odd_rows()]
    for _ in range(12):
        base = sentence(rng, 150).split()
        for _ in range(12):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.randint(0, 3)):
                copy[at] = copy[at].upper() if rng.random() < 0.3 else "zz"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = sorted(simhash.simhash_components(docs).collect())
    numbers = [plain_simhash(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{n:016x}" for n in numbers]
    assert [r.component_id for r in rows] == components_of(numbers)
    assert simhash.simhash_components(odd_docs).count() == len(odd_rows())
    assert simhash.simhash_components(no_docs).count() == 0


def test_crowded_fingerprints_are_linked_like_all_pairs(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(5)]
    numbers = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)}
    numbers = sorted(n - 2**64 if n >= 2**63 else n for n in numbers)
    pairs = simhash.close_pairs(spark.createDataFrame([(n,) for n in numbers], "fingerprint long")).collect()
    unsigned = [n % 2**64 for n in numbers]
    assert all(((r.a % 2**64) ^ (r.b % 2**64)).bit_count() <= 2 for r in pairs)
    low = dict(zip(numbers, range(len(numbers))))
    for _ in range(len(numbers)):
        for r in pairs:
            low[r.a] = low[r.b] = min(low[r.a], low[r.b])
    assert list(low.values()) == components_of(unsigned)


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's whole numbers."""
    kept = {i: [int(np.floor(4096 * float(x))) for x in v] for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    ids = sorted(kept)
    width = len(kept[ids[0]]) // 8
    parts = {i: [kept[i][p * width : (p + 1) * width] for p in range(8)] for i in ids}
    books = [[parts[i][p] for i in ids[:16]] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(6):
        for p in range(8):
            members = defaultdict(list)
            for i in ids:
                members[nearest(parts[i][p], books[p])].append(parts[i][p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else old for e, old in enumerate(books[p])]
    codes = {i: [nearest(parts[i][p], books[p]) for p in range(8)] for i in ids}
    errors = {i: sum(distance(parts[i][p], books[p][codes[i][p]]) for p in range(8)) for i in ids}
    return codes, errors, books


def check_codes(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    codes, errors, books = plain_codes(rows)
    label_errors = defaultdict(int)
    for i, _, label in rows:
        label_errors[label] += errors.get(i, 0)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {i: label for i, _, label in rows}
    found = vector_codes.coded_with_errors(vectors).collect()
    assert sorted(r.vec_id for r in found) == sorted(codes)
    for r in found:
        assert r.code == "".join(f"{c:02x}" for c in codes[r.vec_id])
        assert (r.error, r.label_error, r.codebooks_sha256) == (errors[r.vec_id], label_errors[labels[r.vec_id]], digest)


def test_vector_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 16))
    rows = [(i * 3, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(scale=0.02, size=16)], i % 4 or None) for i in range(900)]
    rows += [(5000 + i, rows[0][1], 1) for i in range(300)]  # one very common vector
    rows += [(1, None, 1), (2, [None] + [0.5] * 15, 1), (4, [float("nan")] * 16, None), (5, [float("inf")] * 16, 2)]
    check_codes(spark, rows)
    check_codes(spark, rows[:5])  # fewer vectors than entries
    check_codes(spark, [(i, [0.25 * (i % 3)] * 8, None) for i in range(40)])  # equal entries: the first one counts
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.coded_with_errors(none).count() == 0
