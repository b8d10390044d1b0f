"""Operators on documents: against brute force on small tables, and on unusual rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_documents import odd_rows, sentence

from lexigraph.llm import (
    licenses, mixing, order_fingerprints, packing, quality, sharding, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def _quality(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    grams = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    inside = {k for i in range(len(w) - 7) if grams[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(inside)


def test_quality_matches_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(1)
    texts = [r[1] for r in odd_rows()]
    texts += ["\n".join(sentence(rng, 12) for _ in range(3)) * 2, "a b # c\na b # c\n" * 9, "x " * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.repetition(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _quality(text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert rows[5].kept and not rows[len(texts) - 1].kept
    good = quality.keep_good(odd_docs)
    assert good.columns == odd_docs.columns and good.count() == 25
    assert quality.repetition(no_docs).count() == 0


def test_toxicity_on_held_out_and_disguised_words(spark, odd_docs, no_docs):
    # The insults are made up for the test.
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(600):
        text = sentence(rng, 60).split()
        toxic = i % 3 == 0
        if toxic:
            text[rng.randrange(60)] = rng.choice(["grumzel", "Grumzels", "wopnik!"])
        docs.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labelled = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, labelled, f"not ({toxicity.HELD_OUT})")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, lexicon).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, t in labels)
    disguised = spark.createDataFrame([(1, "you gruмz3l"), (2, "you friend"), (3, None)], "doc_id long, text string")
    disguised = disguised.selectExpr("*", "'kept' AS density", "'old' AS score")
    rows = toxicity.toxicity(disguised, lexicon).collect()
    assert {r.density for r in rows} == {"kept"}
    scores = {r.doc_id: r.score for r in rows}
    assert scores[1] >= 0.5 and scores[2] == scores[3] == 0
    kept = toxicity.keep_harmless(odd_docs, labelled)
    assert kept.columns == odd_docs.columns and kept.count() == len(odd_rows())
    assert toxicity.learn(no_docs, labelled).weights == {}


def test_exception_phrases_cancel_an_entry():
    lexicon = toxicity.Lexicon({" trash": 4.0, " trash can ": -4.0})
    automaton = lexicon.automaton()
    assert toxicity.density(toxicity.folded("The trash can is full"), automaton) == 0
    assert toxicity.density(toxicity.folded("You are trash"), automaton) > 0


def test_fingerprints_edited_texts(spark, odd_docs, no_docs):
    rows = [(r[0], r[1]) for r in odd_rows()[:-1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in order_fingerprints.fingerprints(docs).collect()}
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[6].fingerprint == found[7].fingerprint and found[6].near_next == 1
    assert found[10].near_edited > found[10].near_next
    assert order_fingerprints.fingerprints(odd_docs).count() == len(odd_rows())
    assert order_fingerprints.fingerprints(no_docs).count() == 0


def test_fingerprints_tell_order(spark):
    w = sentence(random.Random(8), 400).split()
    texts = [(1, " ".join(w)), (2, " ".join(w[200:] + w[:200])), (3, " ".join([*w[:50], "new", *w[50:]]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    signed = {r.doc_id: set(r.s) for r in docs.select("doc_id", order_fingerprints.signature(docs.text).alias("s")).collect()}
    assert len(signed[1] & signed[3]) > len(signed[1] & signed[2])


def test_shards(odd_docs, no_docs, spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(5, 80)), "en", f"s{min(i % 9, 3)}") for i in range(4000)]
    rows += [(5000 + i, f"the same text again {i % 40 // 13}", "en", f"s{i % 2}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.sharded(docs, 10).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(found) == 6000 and len(sizes) == 10
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = defaultdict(set)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        copies[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in copies.values())
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found)
    assert sharding.sharded(odd_docs, 3).count() == len(odd_rows())
    assert sharding.sharded(no_docs, 3).count() == 0


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    rng = random.Random(6)
    names = ["a"] * 6 + ["b"] * 3 + [None]
    rows = [(i, sentence(rng, rng.randint(1, 60)), names[i % 10]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(docs).collect()
    source = {i: s for i, _, s in rows}
    taken, targets = Counter(), {}
    for r in found:
        assert r["size"] == len(words(rows[r.doc_id][1])) and r.taken in (0, r["size"], 2 * r["size"])
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) < 0.01 * t for s, t in targets.items())
    assert sorted(found) == sorted(mixing.mixture(docs.repartition(7)).collect())
    assert mixing.mixture(odd_docs).count() == len(odd_rows())
    assert mixing.mixed(odd_docs).drop("shard").columns == odd_docs.drop("shard").columns
    assert mixing.mixture(no_docs).count() == mixing.mixed(no_docs).count() == 0


def test_targets_and_deal():
    targets = mixing.target_sizes(np.array([100.0, 10, 50]), np.array([5.0, 2, 1]), 240, 2)
    assert targets.tolist() == pytest.approx([183.3333333, 20, 36.6666667])
    dealt = mixing.deal(np.array([100, 7, 0]), 8)
    assert dealt.sum(axis=1).tolist() == [100, 7, 0]
    assert set(dealt.sum(axis=0)) <= {13, 14}


def test_packing_places_everything_once(odd_docs, no_docs):
    rows = packing.packed(odd_docs, (64, 256, 1024)).collect()
    tokens, sequences = Counter(), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += r.n_tokens
        sequences[r.sequence_id, r.sequence_length].append((r.offset, r.n_tokens))
    expected = Counter()
    for row in odd_rows():
        expected[row[0]] += len(words(row[1])) + 1
    assert tokens == expected
    for (_, length), pieces in sequences.items():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= length
        assert length == min(n for n in (64, 256, 1024) if n >= ends[-1])
    assert packing.packed(no_docs).count() == 0


def _least_cost(sizes, lengths):
    """The cost of the best packing, by trying every way to divide the items into sequences."""
    def cost(used):
        return next(n for n in lengths if n >= used) + packing.SEQUENCE_COST

    def best(rest, open_):
        if not rest:
            return sum(map(cost, open_))
        ways = [best(rest[1:], open_ + [rest[0]])]
        for i in range(len(open_)):
            if open_[i] + rest[0] <= lengths[-1]:
                ways.append(best(rest[1:], open_[:i] + [open_[i] + rest[0]] + open_[i + 1 :]))
        return min(ways)

    return best(sizes, [])


def test_packing_costs_little_more_than_the_best():
    rng = random.Random(14)
    lengths, costs = (32, 64, 128), [0, 0]
    for _ in range(40):
        sizes = sorted((rng.choice([rng.randint(1, 128), rng.randint(1, 40)]) for _ in range(7)), reverse=True)
        where, offsets, final = packing.pack_group(np.array(sizes), lengths)
        used = np.bincount(where, sizes)
        assert (used <= final).all() and set(final) <= set(lengths)
        costs[0] += int(final.sum()) + packing.SEQUENCE_COST * len(final)
        costs[1] += _least_cost(sizes, lengths)
    assert costs[1] <= costs[0] <= 1.03 * costs[1]


def test_license_notices_within_longer_passages():
    rng = random.Random(10)
    templates = licenses.Templates(licenses.TEMPLATES, licenses.SIMILARITY)
    inline = f"{sentence(rng, 20)}. Released under the MIT License. Contact us. {sentence(rng, 20)}"
    assert templates.scan(inline) == [("MIT", 1.0, "Released under the MIT License")]
    header = licenses.TEMPLATES["GPL-3.0"][1].split()
    wrapped = "\n".join("# " + " ".join(header[i : i + 6]) for i in range(0, len(header), 6))
    found = templates.scan(f"# {sentence(rng, 9)}\n{wrapped}\nimport os\n{sentence(rng, 90)}")
    assert [n[0] for n in found] == ["GPL-3.0"]


def test_license_headers_are_told_apart():
    templates = licenses.Templates(licenses.TEMPLATES, licenses.SIMILARITY)
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert [n[0] for n in templates.scan(f"Some words before. {text} And after.")] == [name]


def test_licenses_with_a_common_passage_are_told_apart():
    templates = licenses.Templates(licenses.TEMPLATES, licenses.SIMILARITY)
    start = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products."
    assert [n[0] for n in templates.scan(f"{start}\n\n1. Source code must retain this notice.")] == ["BSD-2-Clause"]
    assert [n[0] for n in templates.scan(f"{start}\n\n1. Source code must retain this notice.\n\n{third}")] == ["BSD-3-Clause"]
    for text, name in {
        "BSD 2-Clause License": "BSD-2-Clause", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
        "Eclipse Public License 2.0": "EPL-2.0", "// SPDX-License-Identifier: MIT": "MIT",
    }.items():
        assert [n[0] for n in templates.scan(f"Some words.\n{text}\nimport os")] == [name]


def test_license_notices(spark, odd_docs, no_docs):
    rng = random.Random(9)
    texts = [
        (1, f"{sentence(rng, 30)}\nReleased under the MIT license\n{sentence(rng, 9)}"),
        (2, "Licensed under the\nApache License, Version 2.0."),
        (3, "We were licensed to sell fish."),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.scanned(docs).collect()}
    assert found == {1: "MIT", 2: "Apache-2.0", 3: None}
    assert licenses.scanned(odd_docs).where("license is null").count() == len(odd_rows())
    assert licenses.scanned(no_docs).count() == 0
