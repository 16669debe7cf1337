"""Reviewer decisions: folding the action log, defaults, overlay on the report.

A request starts as ``Pendente`` with an empty note. ``set_status`` sets a status
(an unknown value counts as ``Pendente``); setting ``Pendente`` clears the note.
``save_note`` sets the note only while the status is not ``Pendente``. Only the
order of ``seq`` matters, and copies of one event (equal ``seq``) count once.

The fold is computed with two grouped aggregations instead of a window per
request, so a request with a huge number of actions is pre-aggregated map-side
like any other key:

1. per request: the latest ``seq`` of each of the four statuses (the largest one
   gives the final status), the ``Pendente`` one being ``p``;
2. per request, over events after ``p``: ``q``, the first ``set_status`` (it sets a
   non-pending status) and the ``seq`` of the last ``save_note``.

The final note is the text of that last note (looked up by request and ``seq``) if
it came after ``q`` (notes between ``p`` and ``q`` were saved while pending and are
ignored), else ``""``. Every aggregate is a max or min over plain numbers, so the
aggregations stay hash-based and redelivered copies change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.session import checkpoint_root

# seq values given to the stored starting state, before any real action.
_START_STATUS_SEQ = -(2**63)
_START_NOTE_SEQ = -(2**63) + 1


def known_status(value: Column) -> Column:
    """The status itself when it is one of the four statuses, else ``Pendente``."""
    return F.when(value.isin(*P.STATUSES), value).otherwise(F.lit(P.PENDING))


def fold_decisions(events: DataFrame) -> DataFrame:
    """Each request's current status and note after applying its actions in ``seq`` order."""
    ev = events.select("request_id", "seq", "action", "value")
    is_set = F.col("action") == F.lit(P.SET_STATUS)
    is_note = F.col("action") == F.lit(P.SAVE_NOTE)
    status = known_status(F.col("value"))

    # The latest seq of each status as a plain long keeps the aggregation hash-based
    # (a struct holding text would force a sort-based aggregate).
    latest = {st: f"_last{i}" for i, st in enumerate(P.STATUSES)}
    last = ev.groupBy("request_id").agg(
        *[F.max(F.when(is_set & (status == F.lit(st)), F.col("seq"))).alias(name) for st, name in latest.items()]
    ).withColumn("p", F.col(latest[P.PENDING]))
    newest = F.greatest(*[F.col(name) for name in latest.values()])
    final_status = F.coalesce(
        *[F.when(F.col(name) == newest, F.lit(st)) for st, name in latest.items()], F.lit(P.PENDING)
    )
    after_p = F.col("p").isNull() | (F.col("seq") > F.col("p"))
    tail = (
        ev.join(last.select("request_id", "p"), "request_id")
        .groupBy("request_id")
        .agg(
            F.min(F.when(is_set & after_p, F.col("seq"))).alias("q"),
            F.max(F.when(is_note & after_p, F.col("seq"))).alias("note_seq"),
        )
    )
    # The note text is looked up by (request, seq) so no aggregate carries text.
    notes = ev.where(is_note).select(
        "request_id", F.col("seq").alias("note_seq"), F.coalesce(F.col("value"), F.lit("")).alias("note")
    ).distinct()
    note = F.when(
        (final_status != F.lit(P.PENDING)) & (F.col("note_seq") > F.col("q")), F.col("note")
    ).otherwise(F.lit(""))
    return (
        last.join(tail, "request_id")
        .join(notes, ["request_id", "note_seq"], "left")
        .select("request_id", final_status.alias("status"), note.alias("justificativa"))
    )


def saved_as_events(saved: DataFrame) -> DataFrame:
    """A stored decision as the two actions that rebuild it before any real action."""
    status = known_status(F.col("status"))
    return saved.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(
                    F.lit(_START_STATUS_SEQ).cast("bigint").alias("seq"),
                    F.lit(P.SET_STATUS).alias("action"),
                    status.alias("value"),
                ),
                F.struct(
                    F.lit(_START_NOTE_SEQ).cast("bigint").alias("seq"),
                    F.lit(P.SAVE_NOTE).alias("action"),
                    F.coalesce(F.col("justificativa"), F.lit("")).alias("value"),
                ),
            )
        ).alias("e"),
    ).select("request_id", "e.seq", "e.action", "e.value")


def upsert_decisions(saved: DataFrame, events: DataFrame) -> DataFrame:
    """Stored decisions with new actions applied on top, one row per request of either."""
    log = saved_as_events(saved).unionByName(events.select("request_id", "seq", "action", "value"))
    return fold_decisions(log)


def saved_decisions_state(saved: DataFrame) -> DataFrame:
    """The stored decisions as states: unknown status gives ``Pendente``; pending clears the note."""
    status = known_status(F.col("status"))
    return saved.select(
        "request_id",
        status.alias("status"),
        F.when(status == F.lit(P.PENDING), F.lit("")).otherwise(F.coalesce(F.col("justificativa"), F.lit(""))).alias(
            "justificativa"
        ),
    )


def stale_decisions(saved: DataFrame, events: DataFrame) -> DataFrame:
    """Requests whose stored decision differs from the fold of their action log.

    Both sides are read as states (a request missing on one side is ``Pendente``
    with an empty note there); one row per request where status or note differ.
    """
    stored = saved_decisions_state(saved).select(
        "request_id", F.col("status").alias("saved_status"), F.col("justificativa").alias("saved_note")
    )
    logged = fold_decisions(events).select(
        "request_id", F.col("status").alias("log_status"), F.col("justificativa").alias("log_note")
    )
    both = stored.join(logged, "request_id", "full").select(
        "request_id",
        *[
            F.coalesce(F.col(c), F.lit(default)).alias(c)
            for c, default in (("saved_status", P.PENDING), ("saved_note", ""), ("log_status", P.PENDING), ("log_note", ""))
        ],
    )
    return both.where((F.col("saved_status") != F.col("log_status")) | (F.col("saved_note") != F.col("log_note")))


def default_decisions(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """A decision for every prepared request: pending with an empty note where none exists."""
    dec = decisions.select("request_id", F.col("status").alias("_s"), F.col("justificativa").alias("_j"))
    valid = F.col("_s").isin(*P.STATUSES)
    return requests.select("request_id").join(dec, "request_id", "left").select(
        "request_id",
        F.when(valid, F.col("_s")).otherwise(F.lit(P.PENDING)).alias("status"),
        F.when(valid, F.coalesce(F.col("_j"), F.lit(""))).otherwise(F.lit("")).alias("justificativa"),
    )


def decision_progress(defaults: DataFrame) -> DataFrame:
    """Requests per status (all four listed) and how many of them carry a note."""
    spark = defaults.sparkSession
    statuses = spark.createDataFrame([(s, i) for i, s in enumerate(P.STATUSES)], "status string, _order int")
    counts = defaults.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("justificativa") != F.lit("")).alias("with_note"),
    )
    return (
        F.broadcast(statuses)
        .join(counts, "status", "left")
        .select(
            "status",
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
            F.coalesce("with_note", F.lit(0)).cast("bigint").alias("with_note"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def ensure_decision_columns(requests: DataFrame, sheet_flags: DataFrame) -> DataFrame:
    """Give both report decision columns ``""`` where the request's sheet has no such column.

    ``requests`` must keep ``source_file``; ``sheet_flags`` is
    :func:`revisa.operators.conform.decision_column_flags` of the upload log.
    """
    flagged = requests.join(sheet_flags, "source_file", "left")
    return flagged.withColumns(
        {
            "parecer_servico_graduacao": F.when(
                F.coalesce(F.col("has_parecer_sg"), F.lit(False)), F.col("parecer_servico_graduacao")
            ).otherwise(F.lit("")),
            "observacao_sg": F.when(
                F.coalesce(F.col("has_observacao_sg"), F.lit(False)), F.col("observacao_sg")
            ).otherwise(F.lit("")),
        }
    ).drop("has_parecer_sg", "has_observacao_sg")


def apply_decisions(report: DataFrame, decisions: DataFrame) -> DataFrame:
    """Overwrite verdict and note of requests whose decision is not pending.

    Decisions for requests absent from ``report`` are ignored, so the row count is
    kept, and applying the same decisions twice gives the same rows.
    """
    dec = decisions.select("request_id", F.col("status").alias("_s"), F.col("justificativa").alias("_j"))
    decided = F.col("_s").isNotNull() & (F.col("_s") != F.lit(P.PENDING))
    return (
        report.join(dec, "request_id", "left")
        .withColumns(
            {
                "parecer_servico_graduacao": F.when(decided, F.col("_s")).otherwise(F.col("parecer_servico_graduacao")),
                "observacao_sg": F.when(decided, F.coalesce(F.col("_j"), F.lit(""))).otherwise(F.col("observacao_sg")),
            }
        )
        .drop("_s", "_j")
    )


def not_rejected(report: DataFrame) -> DataFrame:
    """Report rows whose verdict is not exactly ``Indeferido SG`` (nulls pass)."""
    return report.where(~F.col("parecer_servico_graduacao").eqNullSafe(F.lit(P.REJECTED_SG)))


def status_before_each_action(events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each action with ``status_before``: the request's status just before it happens.

    ``events`` holds one row per ``seq``. A segmented scan instead of a window per
    request: rows are range-partitioned on ``(request_id, seq)`` (a request with a
    huge log spreads over many partitions), the running status is computed within
    each (partition, request), and the first request of every partition takes the
    status carried in from earlier partitions. The carry is computed from one
    summary row per partition, a bounded table that is broadcast. The partitioned
    rows are checkpointed so every pass reads the same partitions.
    """
    spark = events.sparkSession
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = num_partitions or max(spark.sparkContext.defaultParallelism, shuffled)
    checkpoint_root(spark)
    ordered = (
        events.select("request_id", "seq", "action", "value")
        .repartitionByRange(parts, "request_id", "seq")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    set_to = F.when(F.col("action") == F.lit(P.SET_STATUS), known_status(F.col("value")))
    before = Window.partitionBy("_part", "request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_local", F.last(set_to, ignorenulls=True).over(before))

    edges = ordered.groupBy("_part").agg(
        F.min("request_id").alias("_first"), F.max("request_id").alias("_last")
    )
    tails = (
        ordered.join(F.broadcast(edges.select("_part", F.col("_last").alias("request_id"))), ["_part", "request_id"])
        .groupBy("_part", "request_id")
        .agg(F.max(F.when(F.col("action") == F.lit(P.SET_STATUS), F.struct("seq", set_to.alias("s")))).alias("_t"))
        .where(F.col("_t").isNotNull())
    )
    carry = (
        F.broadcast(edges.select(F.col("_part"), F.col("_first").alias("request_id")))
        .join(
            F.broadcast(tails.select(F.col("_part").alias("_q"), "request_id", F.col("_t.s").alias("_s"))),
            "request_id",
        )
        .where(F.col("_q") < F.col("_part"))
        .groupBy("_part", "request_id")
        .agg(F.max_by("_s", "_q").alias("_carry"))
    )
    return (
        local.join(F.broadcast(carry), ["_part", "request_id"], "left")
        .select(
            "request_id",
            "seq",
            "action",
            "value",
            F.coalesce(F.col("_local"), F.col("_carry"), F.lit(P.PENDING)).alias("status_before"),
        )
    )
