"""Reading the input tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    later steps see exactly the rows that earlier steps saw.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys with more than this share of all rows are looked up apart; there are at most 1,000 of them.
HOT_SHARE = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str | list[str]) -> DataFrame:
    """Add the columns of ``table`` to the rows with its ``key``; both are stored tables.

    ``table`` has one row per key and says in ``n`` how many rows have it. Rows with a very
    frequent key stay where they are: their few keys are sent to every task. All others
    meet their key by a shuffle, in which no key is large.
    """
    hot = F.broadcast(table.where(F.col("n") > table.select(F.sum("n") * HOT_SHARE).scalar()))
    key = [key] if isinstance(key, str) else key
    rare = rows.join(hot.select(*key), key, "left_anti").join(table, key)
    return rows.join(hot, key).unionByName(rare).drop("n")
