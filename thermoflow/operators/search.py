"""Best-matching lines for search texts, from an index stored as tables.

The index has four tables in one folder:

* ``postings``: a row for each word of each line, sorted by word and ``level``,
  the word's weight in that line in steps of 1/32, so that a filter on both
  skips most of the files;
* ``levels``: for each word and level, how many postings there are and the
  range of their weights;
* ``lines``: the lines themselves, sorted by file and number;
* ``totals``: the number of lines.

A search reads the levels of its words, works out which of them cannot hold a
line among the best, and reads the postings of the others only.  The result
equals that of scoring every line.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.functions.text import space_tokens

LEVELS = 32
SATURATION, LENGTH_SHARE = 1.2, 0.75
POSITION = ["file_name", "line_no"]


def write_index(lines: DataFrame, index_path: str) -> None:
    """Write the index of ``lines`` (``file_name, line_no, line``) to a new folder.

    Words stand between single spaces, as written.  A word's weight in a line
    grows with its occurrences there and shrinks with the line's length against
    the mean length.
    """
    words = F.filter(space_tokens("line"), lambda w: w != "")
    held = lines.select(*POSITION, words.alias("words")).where(F.size("words") > 0)
    totals = held.agg(F.count(F.lit(1)).alias("lines"), F.avg(F.size("words")).alias("mean_words"))
    totals.write.parquet(f"{index_path}/totals")
    mean = lines.sparkSession.read.parquet(f"{index_path}/totals").first()["mean_words"] or 1.0

    each = held.select(*POSITION, F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = each.groupBy(*POSITION, "length", "word").agg(F.count(F.lit(1)).alias("found"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    weighed = counted.select("word", *POSITION, (F.col("found") * (SATURATION + 1) / (F.col("found") + damping)).alias("weight"))
    # The position among the range columns lets a frequent word fill many files.
    weighed.withColumn("level", F.floor(F.col("weight") * LEVELS).cast("int")).repartitionByRange(
        "word", "level", *POSITION
    ).sortWithinPartitions("word", "level", *POSITION).write.parquet(f"{index_path}/postings")
    postings = lines.sparkSession.read.parquet(f"{index_path}/postings")
    levels = postings.groupBy("word", "level").agg(
        F.count(F.lit(1)).alias("postings"), F.min("weight").alias("least"), F.max("weight").alias("most")
    )
    levels.repartitionByRange("word", "level").sortWithinPartitions("word").write.parquet(f"{index_path}/levels")
    lines.select(*POSITION, "line").repartitionByRange(*POSITION).sortWithinPartitions(*POSITION).write.parquet(
        f"{index_path}/lines"
    )


def needed_levels(levels: dict[str, list], rarity: dict[str, float], best: int) -> dict[str, int]:
    """The lowest level of each word that can hold one of the ``best`` lines of a search.

    ``levels`` lists each word's rows of the ``levels`` table.  The ``best``
    heaviest postings of any one word give that many lines a score to reach.  A
    line outside a word's needed levels cannot reach it, even with all the
    other words at their heaviest.
    """
    reach = 0.0
    for word, rows in levels.items():
        seen = 0
        for row in sorted(rows, key=lambda r: -r["level"]):
            seen += row["postings"]
            if seen >= best:
                reach = max(reach, rarity[word] * row["least"])
                break
    heaviest = {w: rarity[w] * max(r["most"] for r in rows) for w, rows in levels.items()}
    needed = {}
    for word, rows in levels.items():
        others = sum(heaviest.values()) - heaviest[word]
        # The slack covers sums that round differently.
        kept = [r["level"] for r in rows if (rarity[word] * r["most"] + others) * (1 + 1e-9) >= reach]
        if kept:
            needed[word] = min(kept)
    return needed


def search_index(spark: SparkSession, index_path: str, searches: Sequence[str], best: int = 10) -> DataFrame:
    """The ``best`` lines for each search text: ``search, rank, file_name, line_no, line, score``.

    Rare words count more.  Equal scores rank by file and line number; lines
    without a searched word never appear.  What passes through the driver is
    bounded by the searches: some 70 levels a word, and the lines found.
    """
    words = {s: sorted({w for w in s.split(" ") if w}) for s in searches}
    known = defaultdict(list)
    asked = sorted({w for ws in words.values() for w in ws})
    for row in spark.read.parquet(f"{index_path}/levels").where(F.col("word").isin(asked)).collect():
        known[row["word"]].append(row)
    total = spark.read.parquet(f"{index_path}/totals").first()["lines"]
    rarity = {}
    for word, rows in known.items():
        n = sum(r["postings"] for r in rows)
        rarity[word] = math.log(1 + (total - n + 0.5) / (n + 0.5))
    wanted = [
        (search, word, level, rarity[word])
        for search, ws in words.items()
        for word, level in needed_levels({w: known[w] for w in ws if w in known}, rarity, best).items()
    ]
    terms = spark.createDataFrame(wanted, "search string, word string, lowest int, rarity double")
    lowest = {w: min(r[2] for r in wanted if r[1] == w) for w in {r[1] for r in wanted}}
    reached = F.lit(False)
    for word, level in lowest.items():
        reached = reached | ((F.col("word") == word) & (F.col("level") >= level))
    found = spark.read.parquet(f"{index_path}/postings").where(reached).join(F.broadcast(terms), "word").where("level >= lowest")
    # Summed in the order of words, so that equal lines get equal scores.
    parts = F.sort_array(F.collect_list(F.struct("word", (F.col("rarity") * F.col("weight")).alias("part"))))
    scored = found.groupBy("search", *POSITION).agg(F.aggregate(parts, F.lit(0.0), lambda a, p: a + p["part"]).alias("score"))
    ranked = Window.partitionBy("search").orderBy(F.desc("score"), *POSITION)
    top = scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
    rows = top.collect()
    hits = spark.createDataFrame(rows, top.schema)
    places = [sorted({r[c] for r in rows}) for c in POSITION]
    lines = spark.read.parquet(f"{index_path}/lines").where(F.col("file_name").isin(places[0]) & F.col("line_no").isin(places[1]))
    return lines.join(F.broadcast(hits), POSITION).select("search", "rank", *POSITION, "line", "score")
