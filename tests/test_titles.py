"""Title clean-up at line terminators, title lookups and the best-ranked pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexigraph.functions.text import clean_title
from lexigraph.operators import graph


def test_line_terminators_do_not_hide_the_end(spark):
    titles = [("a \u0085", "A \u0085"), (" b  ", "B  "), ("c \n ", "C")]
    df = spark.createDataFrame(titles, "raw string, want string")
    assert df.filter(clean_title(F.col("raw")) != F.col("want")).count() == 0
    pages = spark.createDataFrame([(1, "T", "[[#\u0085]] [[#|]] [[#]]")], "doc_id long, title string, all_text string")
    assert graph.extract_links(pages).count() == 1


def test_lookup_and_top_pages(spark):
    titles = spark.createDataFrame([(3, "Ab"), (1, "Ab"), (2, ""), (4, "C")], "doc_id long, title string")
    ranks = spark.createDataFrame([(3, 0.5), (1, 0.5), (2, 0.5), (4, 0.7)], "doc_id long, rank double")
    links = spark.createDataFrame([("Ab", 2), ("", 0), ("C", 1)], "node string, in_degree long")
    asked = spark.createDataFrame([(1, " ab\t"), (2, None), (3, " "), (4, "aB"), (5, "Ab")], "request_id long, title string")
    found = graph.look_up_titles(asked, titles, ranks).orderBy("request_id").collect()
    assert [tuple(r) for r in found] == [
        (1, "Ab", [1, 3], 0.5), (2, None, [], None), (3, "", [2], 0.5), (4, "AB", [], None), (5, "Ab", [1, 3], 0.5),
    ]
    top = graph.top_pages(ranks, titles, links, 2).orderBy("position").collect()
    assert [tuple(r) for r in top] == [(1, 4, "C", 0.7, 1), (2, 1, "Ab", 0.5, 2)]
