"""Mixes sources to target weights without repeating any document too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsieve.llm.texts import WORD, written

#: A source gives at most this many times its words.
EPOCHS = 3

#: Parts of a source's seeded order that are added up independently.
PARTS = 4096


def source_key(source: Column) -> Column:
    """Sorts as the source's code points do, with null last, and is never null."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with the weights dealt in turn, in the order of ``key``."""
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))


def fill(sources: DataFrame, epochs: float = EPOCHS) -> DataFrame:
    """``sources`` (with ``weight`` and ``source_size``) plus each one's ``target``.

    Together the targets are the size of all sources, in proportion to the weights, but none
    exceeds ``epochs`` times its source. What a capped source can't take goes to the others
    by weight, until no target is above its cap. Each pass adds up a few numbers.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = capped = -1
    while True:
        full = cap <= F.col("weight") * level
        n, held, weight = sources.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not weight:
            break
        level, capped = (total - (held or 0)) / weight, n
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(float(max(level, 0)))))


def mix(docs: DataFrame, weights=cycled_weights, epochs: float = EPOCHS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns for each row ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its
    source), ``taken`` (repeats counted), ``copies`` (whole ones) and ``part`` (words of one
    further, cut copy). ``weights`` adds a ``weight`` to a table with one row for each source.

    Every document of a source is repeated as often as its target holds the whole source.
    The rest goes to further copies in a seeded order of the documents, and the copy at
    which it runs out is cut, so a source's words equal its target. The order is added up
    in parts, so a source may hold any share of the rows. Null texts have no words; null is a
    source of its own. Equal seeds give equal mixes.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sizes = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), source_key(F.col("source")).alias("key"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(PARTS)).alias("in_part")), "mixing")
    parts = written(sizes.groupBy("key", "in_part").agg(F.sum("size").alias("words")), "mixing")
    sources = written(weights(parts.groupBy("key").agg(F.sum("words").alias("source_size"))), "mixing")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = fill(sources, epochs).withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("key").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets, "key").drop("words", "weight"))
    before = Window.partitionBy("key", "in_part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("start") - F.coalesce(F.col("before"), F.lit(0))
    more = F.greatest(F.lit(0), F.least("size", left))
    is_whole = (more == F.col("size")) & (F.col("size") > 0)
    return (sizes.withColumn("before", F.sum("size").over(before)).join(starts, ["key", "in_part"])
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + more).alias("taken"),
                    (F.col("whole") + is_whole.cast("long")).alias("copies"),
                    F.when(is_whole, 0).otherwise(more).alias("part")))


def apply_mix(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as :func:`mix` takes them, the cut copies cut.

    ``docs`` has one row for each ``doc_id`` of ``mixed``, in its column ``key``. Columns stay as they are, but for the text of a
    cut copy: its first words, joined by single spaces.
    """
    plan = mixed.select(F.col("doc_id").alias("_id"), F.explode(F.concat(
        F.array_repeat(F.lit(0).cast("long"), F.col("copies").cast("int")),
        F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")))).alias("_cut"))
    words = F.slice(F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0)), F.lit(1), F.col("_cut").cast("int"))
    text = F.when(F.col("_cut") > 0, F.array_join(words, " ")).otherwise(F.col("text"))
    return docs.join(plan, F.col(key) == F.col("_id")).withColumn("text", text).select(*docs.columns)
