"""lexigraph: full-text retrieval and link analysis over wiki page dumps, on Spark.

The library turns a dump of wiki-style XML pages into a search catalog (document
store, title dictionary, positional postings, term statistics and PageRank) and
answers whole tables of keyword queries against it. Every operator is a plain
DataFrame-in, DataFrame-out function; the modules are:

- ``lexigraph.sources``: typed readers for the raw tables, the legacy text
  layouts (import and export) and the parsed-page quarantine.
- ``lexigraph.functions``: column expressions (cleaning, query splitting) and the
  vectorised XML and token helpers that run inside Spark tasks.
- ``lexigraph.operators``: corpus preparation, indexing, link graph and PageRank,
  ranked search, edit merging, search-log analytics, sketches and learning.
- ``lexigraph.plans``: end-to-end builds (catalog build, publish and load) and one
  job per named query, each a function of ``(spark, folder)``.
- ``lexigraph.streaming``: Structured Streaming jobs over the edit feed and the
  search log.
"""

import sys

from pyspark import cloudpickle

# Functions run inside Spark tasks (the XML and token helpers, stateful stream
# functions) are shipped to Python workers by value, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
