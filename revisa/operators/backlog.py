"""How the review backlog developed from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.operators.decisions import known_status


def review_backlog_by_day(requests: DataFrame, events: DataFrame) -> DataFrame:
    """``requests`` in each status at the end of every UTC day of the action log: ``day``, ``status``, ``requests``.

    At a day's end the action with the largest ``seq`` logged so far gives a request's status,
    so a late action of an earlier ``seq`` changes nothing. Only the days on which a request's
    status changed are kept, as one request less in the old status and one more in the new; the
    counts are the running sums of these changes. No table of requests by days is built. A
    request's actions are reduced to one row for each day before they meet in one task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / 86_400_000_000).cast("int"))
    is_set = F.col("action") == P.SET_STATUS
    # Plain numbers keep the aggregation hash-based: the largest seq of each status.
    latest = {f"_{i}": F.max(F.when(is_set & (known_status(F.col("value")) == s), F.col("seq"))) for i, s in enumerate(P.STATUSES)}
    daily = events.groupBy("request_id", day.alias("day")).agg(*[seq.alias(name) for name, seq in latest.items()])
    newest = F.greatest(*latest)
    status = F.coalesce(*[F.when(F.col(name) == newest, i) for i, name in enumerate(latest)])
    daily = daily.where(newest.isNotNull()).select("request_id", "day", F.struct(newest.alias("seq"), status.alias("status")).alias("set"))

    days = Window.partitionBy("request_id").orderBy("day")
    known = daily.join(requests.select("request_id"), "request_id", "left_semi").withColumn("set", F.max("set").over(days))
    moves = known.select("day", F.col("set.status").alias("to"), F.lag("set.status", 1, 0).over(days).alias("from")).where("to != from")
    changes = moves.select("day", F.explode(F.array(F.struct(F.col("to").alias("status"), F.lit(1).alias("n")), F.struct(F.col("from").alias("status"), F.lit(-1).alias("n")))).alias("c"))
    changes = changes.groupBy("day", "c.status").agg(F.sum("c.n").alias("change"))

    # One row for each day and status; a calendar is short whatever the number of requests.
    calendar = events.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    names = F.array(*[F.lit(s) for s in P.STATUSES])
    calendar = calendar.select("day", F.posexplode(names).alias("status", "name"))
    total = requests.agg(F.count(F.lit(1))).scalar()
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("status").orderBy("day"))
    at_start = F.when(F.col("status") == P.STATUSES.index(P.PENDING), total).otherwise(0)
    counted = calendar.join(changes, ["day", "status"], "left").withColumn("requests", (so_far + at_start).cast("bigint"))
    return counted.select("day", F.col("name").alias("status"), "requests")
