"""Daily backlog of open incidents: a sweep over the instants at which incidents open and resolve.

Running sums are taken in two steps, inside each minute and then over the minutes of a
service.  So the events of a busy service are spread over its minutes, and no task
holds more of it than one row per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.lifecycle import utc_date

_SECONDS_PER_DAY, _SECONDS_PER_MINUTE = 86400, 60


def daily_backlog(silver: DataFrame) -> DataFrame:
    """Incidents opened, resolved and left open per UTC date and service, and the most open at once.

    An incident is open from ``created_at`` until just before ``resolved_at``.  Every
    service, NULL included, has a row for each date from the first to the last
    ``created_date`` of the whole table.  ``peak_open`` counts those carried over.
    """
    first, last = silver.agg(F.min("created_date"), F.max("created_date")).first()
    at = silver.where(F.col("created_at").isNotNull()).select("service", F.inline(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("resolved")),
        F.struct(F.col("resolved_at").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("resolved")))))
    # A midnight without events still has the incidents that the day before left open.
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    midnights = (silver.select("service").distinct().withColumn("day", days)
                 .select("service", F.timestamp_seconds(F.unix_date("day") * _SECONDS_PER_DAY).alias("at"),
                         F.lit(0).alias("opened"), F.lit(0).alias("resolved")))
    instants = (at.where(F.col("at").isNotNull() & (utc_date("at") <= F.lit(last))).unionByName(midnights)
                .groupBy("service", "at").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
                .withColumn("change", F.col("opened") - F.col("resolved"))
                .withColumn("minute", F.floor(F.unix_seconds("at") / _SECONDS_PER_MINUTE)))

    within = Window.partitionBy("service", "minute").orderBy("at")
    minutes = (instants.withColumn("running", F.sum("change").over(within)).groupBy("service", "minute")
               .agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"), F.sum("change").alias("change"),
                    F.max("running").alias("highest")))
    after = F.sum("change").over(Window.partitionBy("service").orderBy("minute"))
    carried = minutes.withColumn("after", after).withColumn("day", F.floor(F.col("minute") * _SECONDS_PER_MINUTE / _SECONDS_PER_DAY))
    return (carried.groupBy("service", "day").agg(
        F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"), F.max_by("after", "minute").alias("open_at_end"),
        F.max(F.col("after") - F.col("change") + F.col("highest")).alias("peak_open"))
        .select(F.date_from_unix_date(F.col("day").cast("int")).alias("backlog_date"), "service",
                "opened", "resolved", "open_at_end", "peak_open"))
