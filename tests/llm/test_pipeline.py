"""The whole preparation of a corpus, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from odd_documents import sentence


def test_each_stage_decides_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(15)
    docs, labels = [], []
    for i in range(300):
        words = sentence(rng, 80).split()
        if i % 3 == 0:
            words[rng.randrange(80)] = "grumzel"  # an invented insult
        docs.append((i, " ".join(words), "en", "ab"[i % 2], None))
        labels.append((i, 1, int(i % 3 == 0)))
    docs += [(1000 + i, docs[i][1], "en", "a", None) for i in range(1, 90, 3)]  # copies
    docs += [(2000, "too short", "en", "a", None), (2001, None, None, None, None), (2002, "again " * 90, "en", "b", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    used = {r.doc_id for r in rows}
    assert used and used <= {i for i in range(300) if i % 3}
    assert len(used) > 100 and {r.n_tokens for r in rows} == {81}
