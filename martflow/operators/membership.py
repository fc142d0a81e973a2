"""Which rows of a large table may have their key in a set of keys, found without moving the rows.

Every key of the set marks one of a fixed number of bits, which are kept as rows of 64 bits each. So
however many keys there are, the marks are small enough to send to all tasks. A row whose bit is not marked has
no key in the set; a marked one may have, and is left for an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19   # rows of marks at most, some 20 MB in memory


def _place(key: str) -> tuple[Column, Column]:
    """The row of marks and the bit in it that belong to a key."""
    place = F.xxhash64(F.col(key))
    return F.pmod(place, F.lit(WORDS)), F.pmod(F.shiftright(place, 32), F.lit(64)).cast("int")


def marks_of(members: DataFrame, key: str) -> DataFrame:
    """The marks of all keys in ``members``: at most ``WORDS`` rows."""
    word, bit = _place(key)
    return (members.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))


def may_be_marked(df: DataFrame, key: str, marks: DataFrame, out: str) -> DataFrame:
    """Add the boolean ``out``: false if ``df[key]`` is NULL or surely not among the keys that made ``marks``."""
    word, bit = _place(key)
    found = F.col(key).isNotNull() & F.coalesce(F.getbit("_bits", bit), F.lit(0)).cast("boolean")
    return df.withColumn("_word", word).join(F.broadcast(marks), "_word", "left").withColumn(out, found).drop("_word", "_bits")
