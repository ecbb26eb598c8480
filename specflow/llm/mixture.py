"""Mix the sources of a corpus to target weights by Sainte-Laguë apportionment.

Sizes are words.  Each source's target is cut into equal blocks, and whole
blocks are dealt by highest quotients ``target / (blocks - 1/2)``: first to the
sources, then each source's blocks to its shards.  Within a shard, documents
stand in a seeded order, blocks are taken from its start, and a quota beyond
the shard's own size starts again from there, so documents repeat evenly.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from specflow.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Add ``target``: shares of ``total`` by ``weight``, none above ``most`` times ``source_size``.

    What a capped source can't take goes to the others by weight.  In ascending
    order of cap over weight, a source is capped if its cap is at most its share
    of what the sources before it leave.  ``sources`` holds one row per source.
    """
    level = most * F.col("source_size") / F.col("weight")
    order = Window.orderBy("level", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = sources.withColumn("level", level).withColumns({
        "left": total - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)),
        "weights": F.sum("weight").over(onward),
    })
    share = F.col("left") / F.col("weights")
    ranked = ranked.withColumn("free_level", F.when(F.col("level") > share, share))
    ranked = ranked.withColumn("free_level", F.first("free_level", ignorenulls=True).over(Window.orderBy("level", "place").rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.col("free_level") * F.col("weight"), most * F.col("source_size"))
    return ranked.withColumn("target", target).drop("level", "left", "weights", "free_level")


def apportion(rows: DataFrame, votes: str, seats: str, order: list[str], group: list[str]) -> DataFrame:
    """Add ``quota``: Sainte-Laguë shares of ``seats`` among the rows of each group by ``votes``.

    ``seats`` is equal within a group.  A divisor that is surely too high gives
    the first seats, one that is surely too low gives at most two more candidates
    a row on average, and the highest quotients among these take the rest.
    """
    every = Window.partitionBy(*group)
    rows = rows.withColumns({"all_votes": F.sum(votes).over(every), "half": F.count(F.lit(1)).over(every) / 2})
    seat_count = lambda total: F.when(F.col("all_votes") > 0, F.floor(F.col(votes) * F.greatest(total, F.lit(0.0)) / F.col("all_votes") + 0.5)).otherwise(0)
    rows = rows.withColumns({"sure": seat_count(F.col(seats) - F.col("half")), "most": seat_count(F.col(seats) + F.col("half") + 1)})
    rows = rows.withColumn("open", F.col(seats) - F.sum("sure").over(every))
    candidates = rows.where("most > sure").select("*", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("seat"))
    ranking = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (F.col("seat") - 0.5)), *order)
    won = candidates.withColumn("place_won", F.row_number().over(ranking)).where(F.col("place_won") <= F.col("open"))
    won = won.groupBy(*group, *order).agg(F.count(F.lit(1)).alias("won"))
    keys = list(dict.fromkeys([*group, *order]))
    won = won.select(*[F.col(k).alias(f"won_{k}") for k in keys], "won")
    same = None
    for k in keys:
        same = F.col(k) == F.col(f"won_{k}") if same is None else same & (F.col(k) == F.col(f"won_{k}"))
    joined = rows.join(won, same, "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0)))
    return joined.drop("all_votes", "half", "sure", "most", "open", "won", *[f"won_{k}" for k in keys])


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, block: int = 128, seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document a mix of the sources takes, repeats counted.

    Returns ``key, size, source_size, target, taken``.  Sources in code-point
    order, null last, get ``weights`` in turn and share as many words as the
    corpus has, each at most ``most`` times its own words.  A document gives at
    most ``most`` times its size.  Texts that are null or without words give 0.
    ``key`` must be unique.  Shards hold about 30 times the square root of all
    words, so that both their number and their size grow slowly.  The list of
    sources, one row each, is handled in one task.
    """
    sized = documents.select(F.col(key).alias("doc"), F.col(source).alias("origin"), word_count(F.col(text)).alias("size"))
    sized = cut_lineage(sized)
    sources = sized.groupBy("origin").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("origin").isNull(), F.encode("origin", "UTF-8"))
    sources = sources.withColumn("place", F.row_number().over(by_name))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumns({
        "weight": F.element_at(turns, ((F.col("place") - 1) % len(weights) + 1).cast("int")),
        "all_words": F.sum("source_size").over(Window.partitionBy()),
    })
    sources = capped_targets(sources, F.col("all_words"), most)
    shards = F.ceil(F.col("source_size") / (30 * F.sqrt(F.greatest(F.col("all_words"), F.lit(1))))).cast("long")
    sources = sources.withColumns({"all_blocks": F.round(F.col("all_words") / block).cast("long"), "shards": F.greatest(shards, F.lit(1)), "one": F.lit(1)})
    sources = cut_lineage(apportion(sources, "target", "all_blocks", ["place"], ["one"]).drop("one"))

    placed = sized.join(F.broadcast(sources.select("origin", "place", "shards")), sized.origin.eqNullSafe(sources.origin)).drop("origin")
    placed = placed.withColumn("turn", F.xxhash64("doc", F.lit(seed)))
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc", F.lit(seed + 1)), F.col("shards")))
    shard_sizes = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = shard_sizes.join(F.broadcast(sources.select("place", F.col("quota").alias("source_quota"))), "place")
    quotas = apportion(quotas, "shard_size", "source_quota", ["shard"], ["place"]).select("place", "shard", "shard_size", "quota")

    in_turn = Window.partitionBy("place", "shard").orderBy("turn", "doc").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.withColumn("before", F.coalesce(F.sum("size").over(in_turn), F.lit(0))).join(quotas, ["place", "shard"])
    wanted = F.least(F.col("quota") * block, F.floor(F.col("shard_size") * most))
    rounds = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0)
    rest = wanted - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    rows = rows.select("place", "doc", "size", taken.cast("long").alias("taken"))
    return rows.join(F.broadcast(sources.select("place", "source_size", "target")), "place").select(
        F.col("doc").alias(key), "size", "source_size", F.col("target").cast("double").alias("target"), "taken"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))
