"""Joins that split hot keys across tasks.

When one key holds a large share of the fact rows (one account with a tenth
or a third of all contacts), a plain shuffle join sends all of them to one
task.  ``salted_join`` spreads the rows of hot keys over ``salts`` sub-keys
and replicates only those keys' dimension rows once per sub-key, so every
fact row still meets exactly the dimension rows it would have met.  The hot
key list is what a key's share of the rows makes it: at most ``1 / share``
keys, which bounds the broadcast of that list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SHARE = 0.01
DEFAULT_SALTS = 16


def hot_keys(rows: DataFrame, key: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys holding at least ``share`` of the non-null rows (so at most ``1 / share`` keys)."""
    keyed = rows.select(key).where(F.col(key).isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(key)


def salted_join(
    fact: DataFrame, dim: DataFrame, key: str, how: str, hot: DataFrame, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of ``hot`` keys spread over ``salts`` tasks.

    ``how`` is one of inner, left, left_semi, left_anti.  The result has the
    same rows as the plain join.
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    hashable = [F.col(f"`{f.name}`") for f in fact.schema.fields if not isinstance(f.dataType, T.MapType)]
    spread = F.pmod(F.xxhash64(*hashable), F.lit(salts)).cast("int")
    salted_fact = (
        fact.join(flags, key, "left")
        .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)))
        .drop("_hot")
    )
    replicas = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.join(flags, key, "left").withColumn("_salt", F.explode(replicas)).drop("_hot")
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
