"""Prediction log audit: per-day counts and reconciliation of a log with its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.functions.json_fields import canonical_json
from mailsieve.functions.times import micro_name, minute_name, second_name
from mailsieve.operators.logs import prediction_records

PREDICTION_EVENT = "model_prediction"


def daily_counts(records: DataFrame) -> DataFrame:
    """Predictions per UTC day and logged label (null label is its own group)."""
    valid = records.filter(F.col("ok") & (F.col("event") == F.lit(PREDICTION_EVENT))
                           & F.col("event_time").isNotNull())
    return valid.groupBy(F.to_date("event_time").alias("day"), "label").agg(F.count("*").alias("n"))


def daily_drift(records: DataFrame, models: DataFrame) -> DataFrame:
    """Spam share of predictions per UTC day and serving model, against the model's training data.

    A model serves from its publication until the next one; of models published together the
    greatest id serves. Predictions are counted per instant first. Then each meets only the
    models that served on its day.
    """
    counts = (records.where((F.col("event") == F.lit(PREDICTION_EVENT)) & F.col("ok") & F.col("event_time").isNotNull())
              .groupBy("event_time")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.lit("spam")).alias("n_spam"))
              .withColumn("day", F.to_date("event_time")))
    following = Window.orderBy("published_at")  # one short row per published model
    share = F.when(F.col("n_rows") != 0, F.col("m.n_spam") / F.col("n_rows"))
    serving = (models.groupBy("published_at")
               .agg(F.max(F.struct("model_id", "n_rows", "n_spam")).alias("m"))
               .withColumn("n_rows", F.col("m.n_rows"))
               .select("published_at", F.col("m.model_id").alias("model_id"), share.alias("training_share"),
                       F.lead("published_at").over(following).alias("until")))
    last = counts.agg(F.max("day").alias("last_day"))
    first_day = F.to_date("published_at")
    days = F.sequence(first_day, F.greatest(first_day, F.least(F.to_date("until"), "last_day")))
    served = serving.crossJoin(F.broadcast(last)).withColumn("day", F.explode(days)).drop("last_day")
    c, s = counts.alias("c"), served.alias("s")
    during = ((F.col("c.day") == F.col("s.day")) & (F.col("event_time") >= F.col("published_at"))
              & (F.col("until").isNull() | (F.col("event_time") < F.col("until"))))
    spam_share = F.col("n_spam") / F.col("n")
    return (c.join(s, during, "left").groupBy("c.day", "model_id", "training_share")
            .agg(F.sum("n").alias("n"), F.sum("n_spam").alias("n_spam"))
            .select("day", "model_id", "n", "n_spam", spam_share.alias("spam_share"), "training_share",
                    (spam_share - F.col("training_share")).alias("drift")))


def lost_records(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Log lines that are JSON objects and equal no archived one, whatever their key order,
    white space or escapes."""
    def records(lines: DataFrame) -> DataFrame:
        return lines.withColumn("record", canonical_json(F.col("line"))).where(F.col("record").startswith("{"))

    archived = records(archive).select(F.sha2("record", 256).alias("digest")).distinct()
    return (records(log).withColumn("digest", F.sha2("record", 256)).join(archived, "digest", "left_anti")
            .select("log_file", "line_no", "line"))


def side_counts(records: DataFrame, side: str) -> DataFrame:
    """One row for a log side: records, spam records, bad lines."""
    return records.agg(
        F.lit(side).alias("side"),
        F.count_if("ok").alias("total"),
        F.count_if(F.col("ok") & (F.col("label") == F.lit("spam"))).alias("spam"),
        F.count_if(~F.col("ok")).alias("bad_lines"))


def reconcile(spark: SparkSession, local: DataFrame, archived: DataFrame) -> DataFrame:
    """Compare two parsed prediction logs by total and spam counts.

    Each side is aggregated to one row (partial counts per task, then one merge),
    so only two rows meet at the end; ``agree`` needs equal totals and spam.
    """
    sides = side_counts(local, "local").unionByName(side_counts(archived, "archive"))
    both = Window.partitionBy(F.lit(1))  # exactly two rows, one per side
    return sides.select(
        "side", "total", "spam", (F.col("total") - F.col("spam")).alias("ham"), "bad_lines",
        (F.size(F.collect_set(F.struct("total", "spam")).over(both)) == 1).alias("agree"))


def object_names(records: DataFrame) -> DataFrame:
    """Minute, second and microsecond names of each readable record instant (UTC)."""
    timed = records.filter(F.col("ok") & F.col("event_time").isNotNull())
    return timed.select("log_file", "line_no", minute_name(F.col("event_time")).alias("minute_name"),
                        second_name(F.col("event_time")).alias("second_name"),
                        micro_name(F.col("event_time")).alias("micro_name"))


def bucket_reconciliation(local: DataFrame, archived: DataFrame, minutes: int = 15) -> DataFrame:
    """Per 15-minute event-time bucket: records in the local log, records in the
    archive and the archive objects holding them, with a status.

    ``missing``: the archive has none of the bucket's records (a lost flush);
    ``duplicated``: the archive holds every record more than once, in more than
    one object (a repeated upload); ``extra``: archived records with no local
    record; ``mismatch``: any other difference; ``ok``: equal counts.
    Both sides are reduced to one row per bucket before they meet.
    """
    from mailsieve.functions.times import bucket_end

    def per_bucket(records: DataFrame, extra: list) -> DataFrame:
        timed = records.filter(F.col("ok") & F.col("event_time").isNotNull())
        return timed.groupBy(bucket_end(F.col("event_time"), minutes).alias("bucket")).agg(
            F.count("*").alias("n"), *extra)

    mine = per_bucket(local, []).withColumnRenamed("n", "local_records")
    theirs = (per_bucket(archived, [F.countDistinct("object_name").alias("archived_objects")])
              .withColumnRenamed("n", "archived_records"))
    both = mine.join(theirs, "bucket", "full_outer").select(
        "bucket", F.coalesce("local_records", F.lit(0)).alias("local_records"),
        F.coalesce("archived_records", F.lit(0)).alias("archived_records"),
        F.coalesce("archived_objects", F.lit(0)).alias("archived_objects"))
    loc, arc, objs = F.col("local_records"), F.col("archived_records"), F.col("archived_objects")
    status = (F.when(loc == arc, F.lit("ok"))
              .when(arc == 0, F.lit("missing"))
              .when(loc == 0, F.lit("extra"))
              .when((objs > 1) & (arc % loc == 0), F.lit("duplicated"))
              .otherwise(F.lit("mismatch")))
    return both.withColumn("status", status)


def compacted_archive(archive: DataFrame) -> DataFrame:
    """Archive lines with their UTC ``day``, less the objects that are a repeated upload.

    Objects are the same upload if they have as many lines and these are equal place by place:
    records by value, other lines by text. The one with the smallest name stays. Objects are
    compared by sums of their lines' digests, which tasks add up before anything is shuffled.
    """
    record = canonical_json(F.col("line"))
    value = F.when(record.startswith("{"), record).otherwise(F.coalesce(F.concat(F.lit("text "), "line"), F.lit("null")))
    place = F.row_number().over(Window.partitionBy("object_name").orderBy("line_no"))
    digest = F.sha2(F.concat_ws(" ", place.cast("string"), F.sha2(value, 256)), 256)
    parts = [F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(20,0)") for start in (1, 16, 31)]
    objects = (archive.withColumn("digest", digest).groupBy("object_name")
               .agg(F.count(F.lit(1)).alias("n"), *[F.sum(part).alias(f"sum_{i}") for i, part in enumerate(parts)]))
    content = ["n", "sum_0", "sum_1", "sum_2"]
    first = objects.groupBy(*content).agg(F.min("object_name").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    repeats = objects.join(first, content).filter(F.col("object_name") > F.col("first")).select("object_name")
    kept = archive.join(repeats, "object_name", "left_anti").withColumn("text", F.col("line"))
    return prediction_records(kept, ["object_name", "line_no", "text"]).select(
        F.to_date("event_time").alias("day"), "object_name", "line_no", F.col("text").alias("line"))
