"""Click learning, judged on held-out queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lexigraph.plans import jobs


@pytest.fixture(scope="module")
def examples(spark, sf01):
    return jobs.click_examples_of(spark, sf01)


def test_examples_label_pages_with_the_clicked_title(examples):
    labels = {r.label for r in examples.select("label").distinct().collect()}
    assert labels == {0.0, 1.0, None}
    assert examples.count() == examples.select("sig", "doc_id").distinct().count()
    assert examples.filter("label IS NOT NULL AND weight < 1").count() == 0
    assert examples.groupBy("sig").agg(F.count_distinct("test").alias("n")).filter("n > 1").count() == 0


def test_examples_of_clicked_queries_are_all_labelled_ones(spark, sf01, examples):
    clicked = jobs.click_examples_of(spark, sf01, clicked_only=True)
    labelled = examples.filter("label IS NOT NULL")
    assert clicked.count() == labelled.count() < examples.count()
    assert clicked.exceptAll(labelled).isEmpty()
