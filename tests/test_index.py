"""Tokens, postings and term statistics, checked against the golden corpus and a brute-force tokenizer."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexigraph.functions.tokens import postings_batches
from lexigraph.operators import index
from lexigraph.sources.tables import read_documents


def test_golden_counts(golden_build):
    b = golden_build
    assert b.n_docs == 5
    assert b.postings.agg(F.sum("term_count")).first()[0] == 26
    assert b.terms.count() == 15
    assert b.postings.count() == 23


def test_golden_terms_and_offsets(golden_build):
    terms = {r.term: r.idf for r in golden_build.terms.collect()}
    assert terms["cloud"] == pytest.approx(math.log10(5 / 3), abs=1e-12)
    assert terms["programming"] == pytest.approx(0.397940009, abs=1e-9)
    assert terms["caf"] == pytest.approx(0.698970004, abs=1e-9)
    offsets = {(r.term, r.doc_id): r.offsets for r in golden_build.postings.collect()}
    assert offsets[("cloud", 0)] == [0, 6] and offsets[("cloud", 1)] == [0] and offsets[("cloud", 2)] == [5]
    assert offsets[("programming", 1)] == [6, 18]
    assert offsets[("spark", 1)] == [32] and offsets[("spark", 4)] == [38]


def test_tokens_follow_code_points(spark):
    docs = spark.createDataFrame(
        [(1, "😀 a"), (2, "café cloud9 ABC"), (3, ""), (4, None), (5, "x\U0001F600y")], "doc_id bigint, text string"
    )
    toks = index.tokenize(index.postings(docs)).orderBy("doc_id", "offset").collect()
    assert [(t.doc_id, t.offset, t.term) for t in toks] == [
        (1, 2, "a"), (2, 0, "caf"), (2, 5, "cloud"), (2, 12, "abc"), (5, 0, "x"), (5, 2, "y"),
    ]
    lengths = {r.doc_id: r.doc_len for r in index.doc_lengths(docs).collect()}
    assert lengths == {1: 1, 2: 3, 3: 0, 4: 0, 5: 2}


def _brute_postings(rows):
    out = {}
    for doc_id, text in rows:
        text = text or ""
        found = [(m.start(), m.group().lower()) for m in re.finditer(r"[A-Za-z]+", text)]
        grouped = defaultdict(list)
        for off, term in found:
            grouped[term].append(off)
        for term, offs in grouped.items():
            out[(term, doc_id)] = (len(offs), len(offs) / len(found), offs)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_postings_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = read_documents(spark, folder).select("doc_id", "text")
    got = {(r.term, r.doc_id): (r.term_count, r.tf, r.offsets) for r in index.postings(docs).collect()}
    want = _brute_postings([(r.doc_id, r.text) for r in docs.collect()])
    assert got.keys() == want.keys()
    for key, (count, tf, offs) in want.items():
        g = got[key]
        assert g[0] == count and g[2] == offs and g[1] == pytest.approx(tf, rel=1e-15)


def test_postings_laws(spark, odd):
    docs = read_documents(spark, odd).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    post = index.postings(docs)
    sums = post.groupBy("doc_id").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in index.tokenize(post).collect():
        t = texts[r.doc_id]
        assert t[r.offset : r.offset + len(r.term)].lower() == r.term
        assert r.offset == 0 or not t[r.offset - 1].isascii() or not t[r.offset - 1].isalpha()


def test_term_in_every_document_has_zero_idf(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "")], "doc_id bigint, text string")
    post = index.postings(docs)
    idf = {r.term: r.idf for r in index.term_stats(post, 2).collect()}
    assert idf["a"] == 0.0 and idf["b"] == pytest.approx(math.log10(2))


def test_inverted_index_nests_sorted_postings(golden_build):
    nested = index.inverted_index(golden_build.postings, golden_build.terms)
    row = nested.filter(F.col("term") == "cloud").first()
    assert row.df == 3 and [p.doc_id for p in row.postings] == [0, 1, 2]
    assert row.postings[0].offsets == [0, 6]


def test_tokenizer_property_random_unicode(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aZq é9 \t,ß") + ["\U0001F600", "é", "中", "\x0b", "Ω"])
    texts = st.lists(st.text(alphabet=alphabet, max_size=40), min_size=1, max_size=60)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        docs = spark.createDataFrame(list(enumerate(batch)), "doc_id bigint, text string")
        got = {(r.term, r.doc_id): (r.term_count, r.offsets) for r in index.postings(docs).collect()}
        want = {k: (v[0], v[2]) for k, v in _brute_postings(list(enumerate(batch))).items()}
        assert got == want

    check()


def test_postings_do_not_depend_on_partitioning(spark, sf001):
    docs = read_documents(spark, sf001).select("doc_id", "text")
    one = sorted(tuple(r) for r in index.postings(docs.repartition(1)).collect())
    seven = sorted(tuple(r) for r in index.postings(docs.repartition(7, "doc_id")).collect())
    assert one == seven


def test_memory_of_the_tokenizer_does_not_follow_the_batch():
    texts = pa.array(["spark cloud programming " * 100] * 8000)  # 19 MB
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    tracemalloc.start()
    n_postings = sum(postings.num_rows for postings in postings_batches(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_postings == 3 * len(texts) and peak < 100 << 20
