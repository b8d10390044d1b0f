"""Small hand-made dumps shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_SCHEMA = "line_id bigint, file_name string, line_no bigint, xml string"


def make_dump(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A page dump with line_id 0, 1, 2 ... in the given order."""
    return spark.createDataFrame([(i, "test.xml", i + 1, x) for i, x in enumerate(lines)], DUMP_SCHEMA)


# The golden corpus: five small pages exercising case, anchors, aliases, comments and nesting.
GOLDEN = [
    "<page><title> apple </title><revision><text>Cloud  cloud programming. [[banana]] [[Banana|b]] [[Cherry#x]] [[Nowhere]]</text></revision></page>",
    "<page><title>Banana</title><revision><text>cloud programming programming &amp; spark [[Banana]] [[apple]]</text></revision></page>",
    "<page><title>Cherry</title><revision><comment>[[Apple]]</comment><text>café cloud9 [[#top]] [[ Banana]]</text></revision></page>",
    "<page><title>Date</title><revision><text></text></revision></page>",
    "<page><title>Elder</title><revision><text>[[File:x|see [[Apple]] too]] [[Date]] spark</text></revision></page>",
]
