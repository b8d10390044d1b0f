"""Parse one dump line as a wiki page, inside Spark tasks.

A strict XML parser is needed to tell well-formed lines from broken ones and to
quarantine the broken ones: Spark's ``xpath`` functions fail the whole job on a
malformed line, and ``from_xml`` accepts junk after the root element. The helper
uses the standard library's expat parser in streaming mode, so each line is
parsed once, with no tree, and every field the operators need comes out of that
one pass. A task parses a few megabytes of lines at a time and passes them on at once,
so its memory does not grow with the lines that Spark hands it together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lexigraph.functions.tokens import text_slices

PAGE_FIELDS = T.StructType(
    [
        T.StructField("well_formed", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("all_text", T.StringType()),
        T.StructField("revision_times", T.ArrayType(T.StringType())),
    ]
)

# Blanks allowed around the one XML document of a line.
_BLANKS = " \t\r\n"


class _PageCollector:
    """Expat handlers gathering the text nodes of title, text, the whole page and revision timestamps."""

    def __init__(self) -> None:
        self.title: list[str] = []
        self.text: list[str] = []
        self.everything: list[str] = []
        self.times: list[str] = []
        self.stamp: list[str] | None = None
        self.depth = 0
        self.in_title = 0
        self.in_text = 0
        self.in_revision = 0

    def start(self, name: str, attrs: dict) -> None:
        self.depth += 1
        if name == "title":
            self.in_title += 1
        elif name == "text":
            self.in_text += 1
        elif name == "revision":
            self.in_revision += 1
        elif name == "timestamp" and self.in_revision and self.stamp is None:
            self.stamp = []

    def end(self, name: str) -> None:
        self.depth -= 1
        if name == "title":
            self.in_title -= 1
        elif name == "text":
            self.in_text -= 1
        elif name == "revision":
            self.in_revision -= 1
        elif name == "timestamp" and self.stamp is not None:
            self.times.append("".join(self.stamp))
            self.stamp = None

    def chars(self, data: str) -> None:
        if self.depth == 0:
            return
        self.everything.append(data)
        if self.in_title:
            self.title.append(data)
        if self.in_text:
            self.text.append(data)
        if self.stamp is not None:
            self.stamp.append(data)


def parse_page(line: str | None) -> tuple:
    """Parse one line: (well_formed, error, title, text, all_text, revision_times).

    ``title`` and ``text`` join the text nodes under all ``title`` and ``text``
    elements in document order; ``all_text`` joins every text node of the root
    element. Entities and CDATA are decoded, child tags dropped, whitespace kept.
    """
    if line is None:
        return (False, "null line", None, None, None, None)
    body = line.strip(_BLANKS)
    if not body:
        return (False, "empty line", None, None, None, None)
    collector = _PageCollector()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = collector.start
    parser.EndElementHandler = collector.end
    parser.CharacterDataHandler = collector.chars
    try:
        parser.Parse(body, True)
    except expat.ExpatError as err:
        return (False, f"not well-formed XML: {expat.ErrorString(err.code)} at column {err.offset}", None, None, None, None)
    except (RecursionError, ValueError) as err:
        return (False, f"unparsable: {err}", None, None, None, None)
    return (
        True,
        None,
        "".join(collector.title),
        "".join(collector.text),
        "".join(collector.everything),
        collector.times,
    )


def parsed_batches(xml_col: str, parsed_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: adds the struct column ``parsed_col`` (``PAGE_FIELDS``, see ``parse_page``) to each line."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = to_arrow_type(PAGE_FIELDS)
        for batch in batches:
            for piece in text_slices(batch, xml_col):
                values = zip(*map(parse_page, piece.column(xml_col).to_pylist()))
                columns = [pa.array(column, field.type) for column, field in zip(values, fields)]
                pages = pa.StructArray.from_arrays(columns, fields=list(fields))
                yield pa.RecordBatch.from_arrays([*piece.columns, pages], [*piece.schema.names, parsed_col])

    return parse
