"""Merging the edit feed: latest revision per title, idempotent and order-free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pages_helpers import make_dump
from lexigraph.operators import corpus

EDIT_SCHEMA = "edit_id bigint, received_at timestamp, xml string"


def _page(title, stamp, text):
    return f"<page><title>{title}</title><revision><timestamp>{stamp}</timestamp><text>{text}</text></revision></page>"


def test_revision_time_is_greatest_timestamp(spark):
    line = (
        "<page><title>a</title><revision><timestamp>2026-03-02T00:00:00Z</timestamp></revision>"
        "<revision><timestamp>2026-03-09T08:00:00Z</timestamp></revision></page>"
    )
    parsed = corpus.parse_lines(make_dump(spark, [line]))
    got = parsed.select(corpus.revised_at(parsed).alias("t")).first().t
    assert got == dt.datetime(2026, 3, 9, 8)
    assert parsed.select(F.col("_page.well_formed")).first()[0]
