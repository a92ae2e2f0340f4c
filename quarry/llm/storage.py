"""Intermediate tables in the shared folder, and membership filters of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path, run_id

FILTER_WORDS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the session's shared folder and read it back.

    What follows reads the files, so a lost executor repeats only its own part,
    later steps read only the columns they use, and Spark knows the size of the
    table when it plans joins.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, column: str, name: str) -> DataFrame:
    """Like :func:`stored`, but dealt into buckets by ``column``.

    Joins on that column then read the files where they lie and shuffle the other table
    only.  Spark finds the buckets through its catalog; the entry is dropped at once, the
    files stay.
    """
    spark = df.sparkSession
    table = f"quarry_{name}_{run_id().replace('-', '_')}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), column)
     .saveAsTable(table, format="parquet", path=fresh_path(spark, "llm", name)))
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return found


def membership_filter(values: DataFrame) -> np.ndarray:
    """A bit map that has the bit of every value in the one long column of ``values``.

    It takes 2 MB whatever the number of values is.  Values that are not among
    them may pass as well, more of them the fuller the map is, so an exact join
    has to follow; the map only spares that join most of its rows.
    """
    value = F.col(values.columns[0])
    bits = (values.where(value.isNotNull())
            .select(F.shiftrightunsigned(value, 6).bitwiseAND(FILTER_WORDS - 1).alias("word"),
                    F.expr(f"shiftleft(1L, int({values.columns[0]} & 63))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    words = np.zeros(FILTER_WORDS, dtype=np.int64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


def may_contain(filled: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``values`` have their bit in the filter."""
    word = filled[(values >> np.uint64(6)) & np.uint64(FILTER_WORDS - 1)]
    return (word >> (values & np.uint64(63))) & np.uint64(1) != 0


def shared(spark: SparkSession, value):
    """Send a value of bounded size to every executor once."""
    return spark.sparkContext.broadcast(value)
