"""Exact ranks, splits and seeded samples that scale.

A window ordered over the whole input runs in one task. Instead, :func:`exact_rank`
range-partitions the (narrow) key columns, sorts each partition, numbers rows
within it with ``monotonically_increasing_id`` and adds the number of rows in
earlier partitions. Only one count per partition reaches the driver. The ranked
keys are checkpointed to the shared folder so the counts and the ranks come from
the same rows even if executors are lost and tasks rerun.

"Random" orders are seeded hash orders: ``md5(seed || ':' || id)``, ties by id.
The same seed gives the same order whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.session import ensure_checkpoint_dir

RANK = "rank"


def seeded_order(seed: int, key: str = "email_id") -> Column:
    """Seeded hash of a key; ordering by it then the key is a seeded permutation."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col(key).cast("string")))


def exact_rank(df: DataFrame, order: list[Column | str], partitions: int | None = None,
               rank_col: str = RANK) -> DataFrame:
    """``df`` plus a 1-based ``rank_col`` following ``order`` (which must be unique).

    Pass only the key columns; join wide columns back afterwards.
    """
    return exact_rank_total(df, order, partitions, rank_col)[0]


def exact_rank_total(df: DataFrame, order: list[Column | str], partitions: int | None = None,
                     rank_col: str = RANK) -> tuple[DataFrame, int]:
    """:func:`exact_rank` and the number of rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mono"))
    tagged = tagged.checkpoint(eager=True)
    sizes = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((part, running))
        running += count
    starts = spark.createDataFrame(offsets or [(0, 0)], "_part int, _start bigint")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ranked = tagged.join(F.broadcast(starts), "_part")
    return ranked.select(*df.columns, (F.col("_start") + local + 1).alias(rank_col)), running


def class_sizes(df: DataFrame, col: str) -> dict:
    """Rows per value of a low-cardinality column (aggregated on the cluster)."""
    return {r[col]: r["count"] for r in df.groupBy(col).count().collect()}


#: Each count of a class tells hashes apart by so many more hex digits, so at most 16**3 counts reach the driver.
DIGITS = 3
#: So few rows of a class may be sorted to find the last one of its sample.
FEW = 1000


def first_in_order(df: DataFrame, by: str, sizes: dict, takes: dict, seed: int, key: str) -> Column:
    """Whether a row is among the first ``takes[value]`` of its value of ``by`` in seeded order.

    ``sizes`` are the :func:`class_sizes` of ``by``; ``key`` must be unique.

    Nothing is sorted. Rows are counted by the first digits of their hash, then the rows at the cut by more
    digits, until few enough are left there to read the last row of the sample.
    """
    digest = seeded_order(seed, key)
    taken = F.lit(False)
    cuts = {}  # per value: first digits of the hash at the cut, rows still to take there, rows there
    for value, size in sizes.items():
        if takes[value] >= size:
            taken = taken | F.col(by).eqNullSafe(F.lit(value))
        elif takes[value] > 0:
            cuts[value] = ("", takes[value], size)

    def at_cut() -> DataFrame:
        near = F.lit(False)
        for value, (digits, _, _) in cuts.items():
            near = near | (F.col(by).eqNullSafe(F.lit(value)) & F.startswith(digest, F.lit(digits)))
        return df.where(near).select(by, digest.alias("_h"), key)

    for n_digits in range(DIGITS, 32, DIGITS):
        if all(size <= FEW for _, _, size in cuts.values()):
            break
        counts = at_cut().groupBy(by, F.substring("_h", 1, n_digits).alias("_d")).count().collect()
        for value in cuts:
            left = cuts[value][1]
            for digits, size in sorted((r["_d"], r["count"]) for r in counts if r[by] == value):
                if left <= size:
                    cuts[value] = (digits, left, size)
                    break
                left -= size
    rows = sorted((r["_h"], r[key], r[by]) for r in at_cut().collect()) if cuts else []
    for value, (_, left, _) in cuts.items():
        last_hash, last_key, _ = [r for r in rows if r[2] == value][left - 1]
        before = (digest < last_hash) | ((digest == last_hash) & (F.col(key) <= F.lit(last_key)))
        taken = taken | (F.col(by).eqNullSafe(F.lit(value)) & before)
    return taken


def chronological_split(df: DataFrame, train: float = 0.7, val: float = 0.1,
                        order: tuple[str, ...] = ("received_timestamp", "email_id")) -> DataFrame:
    """Oldest ``int(n*train)`` rows train, next ``int(n*val)`` validation, rest test.

    Adds ``position`` (1-based) and ``split``.
    """
    ranked, n = exact_rank_total(df, list(order), rank_col="position")
    n_train = int(n * float(train))
    n_val = int(n * float(val))
    return ranked.withColumn(
        "split", F.when(F.col("position") <= n_train, F.lit("train"))
        .when(F.col("position") <= n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test")))


def shuffle_rows(df: DataFrame, seed: int = 0, key: str = "email_id") -> DataFrame:
    """Seeded random permutation: ``position`` 1..n."""
    keyed = df.withColumn("_h", seeded_order(seed, key))
    return exact_rank(keyed, ["_h", key], rank_col="position").drop("_h")


def undersample(df: DataFrame, col: str = "y", seed: int = 0, key: str = "email_id") -> DataFrame:
    """Exactly ``min`` class size rows of every class, drawn without replacement."""
    sizes = class_sizes(df, col)
    if not sizes:
        return df
    return df.where(first_in_order(df, col, sizes, dict.fromkeys(sizes, min(sizes.values())), seed, key))


def stratified_split(df: DataFrame, stratum: str, split: float = 0.8, seed: int = 0,
                     key: str = "email_id") -> DataFrame:
    """``int(n_s*split)`` random rows of each stratum to train, the rest test."""
    sizes = class_sizes(df, stratum)
    takes = {value: int(size * float(split)) for value, size in sizes.items()}
    is_train = first_in_order(df, stratum, sizes, takes, seed, key)
    return df.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def holdout(df: DataFrame, chosen: DataFrame, key: str = "email_id") -> DataFrame:
    """Rows of ``df`` not in ``chosen``, by identity (the key), not by value."""
    return df.join(chosen.select(key), key, "left_anti")


def concat_frames(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def running_totals(df: DataFrame, order: list[Column | str], sums: list[str],
                   partitions: int | None = None, rank_col: str | None = None) -> DataFrame:
    """Adds ``cum_<c>`` (running sum of ``c`` through each row, in ``order``) and,
    if ``rank_col`` is given, the 1-based position. ``order`` must be unique.

    Same plan as :func:`exact_rank`: range partitions, per-partition totals
    (one row each to the driver), offsets broadcast back, and a window that runs
    inside each range partition only.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    totals = sorted(tuple(r) for r in ranged.groupBy("_part")
                    .agg(F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in sums]).collect())
    rows, run = [], [0] * (len(sums) + 1)
    for t in totals:
        rows.append((t[0], *run))
        run = [a + (b or 0) for a, b in zip(run, t[1:])]
    schema = "_part int, _n0 bigint, " + ", ".join(f"_o_{c} {df.schema[c].dataType.simpleString()}"
                                                   for c in sums)
    offsets = spark.createDataFrame(rows or [(0, 0, *([0] * len(sums)))], schema)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    out = ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in sums],
        *([(F.col("_n0") + F.row_number().over(within)).alias(rank_col)] if rank_col else []))
    return out
