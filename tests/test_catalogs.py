"""Catalogs from an older build's exports, and the comparison of two catalogs."""

from __future__ import annotations
from lexigraph.operators.index import inverted_index
from lexigraph.operators.search import SignatureSearch
from lexigraph.plans.catalog import build_catalog, catalog_changes, catalog_of_exports
from pages_helpers import GOLDEN, make_dump

EXPORTS = "line_id bigint, dataset string, file_name string, line string"


def _answers(spark, catalog, queries=("cloud programming", "spark", "cloud", "caf")):
    asked = spark.createDataFrame(list(enumerate(queries)), "query_id bigint, query string")
    search = SignatureSearch(
        asked, catalog.postings, catalog.terms, doc_ranks=catalog.doc_ranks, titles=catalog.titles, docs=catalog.docs
    )
    return sorted(tuple(r) for r in search.search().collect())


def test_last_lines_count_and_missing_parts_are_defined(spark, tmp_path):
    # Made-up export lines, some broken on purpose.
    lines = [
        ("raw", "1\told"), ("raw", "1\tred fox"), ("raw", "3\t"), ("rank", "1\t0.5"), ("rank", "2\tNaN"), ("id-title-map", "1\tFox"),
        ("map", "Other\t1"), ("index", "fox\t9\t1;0.1;0"), ("index", "fox\t0.5\t1;0.5;4,4,0/2;0.5;2147483647/3;0.5;7"), ("index", "x"),
    ]
    exports = spark.createDataFrame([(i, d, "f", line) for i, (d, line) in enumerate(lines)], EXPORTS)
    catalog, rejected = catalog_of_exports(exports, str(tmp_path))
    assert sorted(r.line_id for r in rejected.collect()) == [4, 9]
    assert _answers(spark, catalog, ["fox"]) == [
        (0, 1, 1, "Fox", 0.7 + 0.3 * 0.5, ["red fo", "red fo", "red fo"]), (0, 2, 2, None, 0.7, []), (0, 3, 3, None, 0.7, [""]),
    ]


def test_catalog_changes(spark, golden_build):
    old = golden_build.catalog
    assert catalog_changes(old, old).count() == 0
    lines = [line.replace("spark [[Banana]]", "[[Banana]]") for line in GOLDEN if "> apple <" not in line]
    new = build_catalog(make_dump(spark, lines)).catalog
    forth = {(r.part, r.title, r.term): (r.change, r.old_value, r.new_value) for r in catalog_changes(old, new).collect()}
    assert forth["document", "Apple", ""][0] == "removed" and forth["document", "Banana", ""][0] == "changed"
    assert forth["term", "", "spark"] == ("changed", 2.0, 1.0)
    assert forth["posting", "Banana", "spark"][0] == "removed" and ("document", "Cherry", "") not in forth
    other = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {(r.part, r.title, r.term): (other[r.change], r.new_value, r.old_value) for r in catalog_changes(new, old).collect()}
    assert back == forth
