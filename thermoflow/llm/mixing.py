"""Mix sources to target weights by handing out equal-sized blocks of words.

Each source gets a target share of all words, and documents are dealt into
shards of bounded size.  Sainte-Laguë apportionment gives every source, and
within it every shard, a whole number of blocks: each next block goes where
target / (2 * blocks so far + 1) is highest.  A shard's documents stand in an
order drawn from a seed, and its blocks are taken from the front, starting over
when the quota is larger than the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.llm.components import staged
from thermoflow.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 20_000_000
REPEATS = 3
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: its weight's share of all words, at most ``repeats`` times its own.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources by
    code point, null last, take the weights in turn, again and again.  What a
    source cannot use goes to the others by weight.  Adds ``weight`` and
    ``target``.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn))
    # Sources reach their limit in the order of limit / weight; the rest share what is left by weight.
    limit = F.col("source_size") * float(repeats)
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    later = filled.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(later)
    shared = weighed.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(limit / F.col("weight"), "level"))).over(Window.partitionBy())
    target = F.when(F.col("full"), limit).otherwise(rest["level"] * F.col("weight"))
    return shared.withColumn("target", target.cast("double")).drop("level", "full")


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str, result: str = "blocks") -> DataFrame:
    """Sainte-Laguë: give each group's ``seats`` to its parties by highest quotients votes / (2 * held + 1).

    The divisor that the last seat has lies between two bounds, which settle all
    but about one seat per party; only the quotients between them are ranked.
    Equal quotients go to the first party.  Parties without votes get none.
    """
    whole = Window.partitionBy(group)
    some = parties.where((F.col(votes) > 0) & (F.col(seats) > 0))
    half, total = F.count("*").over(whole) / 2, F.sum(votes).over(whole)
    fewest = F.when(F.col(seats) > half, F.floor(F.col(votes) * (F.col(seats) - half) / total + 0.5)).otherwise(F.lit(0))
    bounded = some.withColumn("sure", F.greatest(F.lit(0), fewest - 1).cast("long")).withColumn(
        "most", F.floor(F.col(votes) * (F.col(seats) + half) / total + 0.5).cast("long") + 1
    )
    open_seats = F.col(seats) - F.sum("sure").over(whole)
    quotients = bounded.withColumn("open", open_seats).withColumn("held", F.explode(F.sequence("sure", "most")))
    best = Window.partitionBy(group).orderBy(F.desc(F.col(votes) / (2 * F.col("held") + 1)), party)
    won = quotients.withColumn("place", F.row_number().over(best)).groupBy(group, party).agg(
        (F.first("sure") + F.sum((F.col("place") <= F.col("open")).cast("long"))).alias(result)
    )
    return won


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
    row: str | None = None,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``key``, ``size`` (words; null text: 0), ``source_size``,
    ``target`` and ``taken``, which counts repeats.  No document is taken more
    than ``repeats`` times over.  Every input row gives one row; a null source is a
    source of its own; runs with the same seed agree.  Where keys may be missing
    or repeated, ``row`` names a column that tells the rows apart and is returned too.
    """
    counted = docs.select(
        F.col(key).alias("id"),
        *([F.col(row).alias("row"), F.xxhash64(text).alias("content")] if row else []),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = staged(counted, "mixing")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(
        source_targets(sources, weights, repeats)
        .withColumn("shards", F.ceil(F.col("source_size") / shard_words).cast("int"))
        .withColumn("all", F.lit(0))
        .withColumn("seats", F.ceil(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
        .withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))),
        "mixing",
    )
    quotas = apportion(targets, "all", "name", "target", "seats", "quota").drop("all")

    def draw(seed: int) -> Column:
        by_id = F.xxhash64(F.lit(seed), "id")
        return F.when(F.col("id").isNull(), F.xxhash64(F.lit(seed), "content")).otherwise(by_id) if row else by_id

    dealt = (
        sized.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .join(targets.select("name", "source_size", "target", "shards"), "name")
        .withColumn("shard", F.pmod(draw(seed + 1), F.greatest("shards", F.lit(1))).cast("int"))
    )
    shards = dealt.groupBy("name", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, "name", "left")
    shard_quotas = apportion(shards, "name", "shard", "shard_size", "quota")
    shards = shards.join(shard_quotas, ["name", "shard"], "left").select(
        "name", "shard", "shard_size", F.coalesce("blocks", F.lit(0)).alias("blocks")
    )

    line = Window.partitionBy("name", "shard").orderBy(draw(seed), "id", *(["content", "row"] if row else []))
    placed = dealt.withColumn("start", F.sum("size").over(line) - F.col("size")).join(shards, ["name", "shard"])
    words = F.least(F.col("blocks") * block_words, F.col("shard_size") * repeats)
    full = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    front = words - full * F.col("shard_size")
    once_more = F.greatest(F.lit(0), F.least("size", front - F.col("start")))
    taken = (full * F.col("size") + once_more).cast("long")
    rows = [F.col("row").alias(row)] if row else []
    return placed.select(F.col("id").alias(key), *rows, "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document once for each time it is taken, with all its columns and ``copy`` from 1.

    Texts stay whole: a document at the edge of a quota, taken in part, is rounded
    to a whole copy or none, whichever is nearer.  ``mix_sources`` has the exact
    words.  Documents of which no copy is taken are left out.  Rows with a missing
    or repeated ``key`` are documents of their own.
    """
    rows = staged(docs.drop("copy").withColumn("__row", F.monotonically_increasing_id()), "mixing")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mix_sources(rows, key, text, source, row="__row", **options).where(F.col("taken") > 0)
    copies = taken.select("__row", times.alias("__times")).where(F.col("__times") > 0)
    mixed = rows.join(copies.hint("merge"), "__row")  # as many as documents: never broadcast
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.drop("copy").columns, "copy")


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
