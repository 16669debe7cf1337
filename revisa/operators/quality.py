"""Data-quality reports over the uploaded tables and the reviewer action log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisa import profile as P
from revisa.functions import null_tokens, with_clean_key
from revisa.functions.cells import trim_ws
from revisa.operators.conform import require_columns
from revisa.operators.decisions import known_status, status_before_each_action
from revisa.operators.ordering import number_within
from revisa.profile import DEFAULT_PROFILE, Profile


def name_variants(requests: DataFrame) -> DataFrame:
    """Students whose requests carry two or more distinct non-null names."""
    names = requests.where(F.col("nome_completo").isNotNull()).select("nusp", "nome_completo").distinct()
    return (
        names.groupBy("nusp")
        .agg(F.sort_array(F.collect_list("nome_completo")).alias("names"))
        .withColumn("variants", F.size("names").cast("bigint"))
        .where(F.col("variants") >= 2)
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Groups of requests equal in every prepared column except ``request_id``."""
    content = [c for c in requests.columns if c != "request_id"]
    return (
        requests.groupBy(*content)
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
        )
        .where(F.col("copies") >= 2)
        .select("first_request_id", "copies", "request_ids")
    )


def duplicate_history_rows(history_raw: DataFrame) -> DataFrame:
    """Stored history rows that occur two or more times, with their number of copies.

    Nearly all rows differ, so counting within each stored file would hold the whole file in
    memory and save nothing. Rows are dealt out by content first, into parts of a bounded size.
    """
    return (
        history_raw.repartition(*history_raw.columns)
        .groupBy(*history_raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def file_quality_report(
    headers: DataFrame,
    history_raw: DataFrame,
    requests_raw: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
) -> DataFrame:
    """Per uploaded sheet: rows loaded, rows with an unreadable number, missing columns."""

    def per_file(df: DataFrame, key: str, kind: str) -> DataFrame:
        keyed = with_clean_key(df.select("source_file", key), key, "_key")
        return keyed.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_key").isNull()).alias("invalid_keys"),
        ).withColumn("kind", F.lit(kind))

    counts = per_file(history_raw, "numero_usp", P.KIND_HISTORY).unionByName(
        per_file(requests_raw, "n_usp", P.KIND_REQUESTS)
    )
    gaps = (
        require_columns(headers, profile)
        .groupBy("source_file")
        .agg(F.sort_array(F.collect_list(F.struct("contract_position", "missing_column"))).alias("_gaps"))
        .select("source_file", F.transform("_gaps", lambda g: g["missing_column"]).alias("missing_columns"))
    )
    return (
        headers.select("source_file", "kind")
        .join(counts, ["source_file", "kind"], "left")
        .join(gaps, "source_file", "left")
        .select(
            "source_file",
            "kind",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("invalid_keys", F.lit(0)).cast("bigint").alias("invalid_keys"),
            F.coalesce("missing_columns", F.array().cast("array<string>")).alias("missing_columns"),
        )
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Redelivered copies are equal in every column, so a plain ``distinct`` (a hash
    aggregate on all columns) gives one row per ``seq`` without the sort-based
    aggregate that keeping the first row of each ``seq`` would need.
    """
    return events.distinct()


def decision_event_audit(events: DataFrame, requests_raw: DataFrame) -> DataFrame:
    """Quality figures of the action log: repeats, unknown words, orphans, ignored notes."""
    unique = distinct_events(events).select("seq", "request_id", "action", "value")
    is_set = F.col("action") == F.lit(P.SET_STATUS)
    is_note = F.col("action") == F.lit(P.SAVE_NOTE)
    requests = with_clean_key(requests_raw.select("request_id", "n_usp"), "n_usp", "_key").select(
        "request_id", F.col("_key").isNotNull().alias("_valid")
    )
    # Status in force when each action happens: the last status set before it.
    audited = status_before_each_action(unique).withColumnRenamed("status_before", "_status_before").join(
        requests, "request_id", "left"
    )
    figures = audited.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("action").isin(P.SET_STATUS, P.SAVE_NOTE)).alias("unknown_action"),
        F.count_if(is_set & ~F.coalesce(F.col("value").isin(*P.STATUSES), F.lit(False))).alias("unknown_status"),
        F.count_if(F.col("_valid").isNull()).alias("absent_request"),
        F.count_if(F.col("_valid") == F.lit(False)).alias("dropped_request"),
        F.count_if(is_note & (F.col("_status_before") == F.lit(P.PENDING))).alias("ignored_notes"),
    )
    rows = events.agg(F.count(F.lit(1))).scalar()
    return figures.select(
        rows.alias("rows"),
        "events",
        (rows - F.col("events")).alias("redelivered"),
        "unknown_action",
        "unknown_status",
        "absent_request",
        "dropped_request",
        "ignored_notes",
    )


def daily_review_activity(events: DataFrame) -> DataFrame:
    """Actions per UTC calendar day and action, counting each ``seq`` once."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("logged_at")) / F.lit(86_400_000_000)).cast("int"))
    return (
        distinct_events(events)
        .groupBy(day.alias("day"), F.col("action"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("request_id").alias("requests"))
    )


def decision_history(events: DataFrame) -> DataFrame:
    """Each change of a request's status, numbered in ``seq`` order; all start as pending.

    Both steps work on parts of a request's log, so a request with a huge log spans many tasks.
    """
    unique = distinct_events(events).where(F.col("action") == P.SET_STATUS)
    status = known_status(F.col("value"))
    changes = status_before_each_action(unique).where(F.col("status_before") != status).select("request_id", "seq", status.alias("status"))
    placed = number_within(changes, "request_id", "seq", "position")
    return placed.join(unique.select("seq", "logged_at"), "seq").select(
        "request_id", F.col("position").cast("int").alias("position"), "status", "seq", "logged_at"
    )


def reviewer_workload(events: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Per reviewer: actions, requests handled, requests decided and mean hours to the decision.

    A decision counts for who took it, from the request's first action by anyone.
    Actions without a named reviewer are one group.
    """
    name = F.lower(trim_ws(F.col("reviewer")))
    named = reviewers.select("seq", F.when(name != "", name).alias("reviewer"))
    micros = F.unix_micros("logged_at")
    actions = distinct_events(events).join(named, "seq", "left")
    handled = actions.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("request_id").alias("requests")
    )
    last = F.when(F.col("action") == P.SET_STATUS, F.col("seq"))
    requests = actions.groupBy("request_id").agg(
        F.min(micros).alias("first"),
        F.max_by(F.struct("value", "reviewer", micros.alias("at")), last).alias("last"),
    )
    hours = (F.col("last.at") - F.col("first")) / 3_600_000_000
    decided = (
        requests.where(F.col("last.value").isin(*[s for s in P.STATUSES if s != P.PENDING]))
        .groupBy(F.col("last.reviewer").alias("_reviewer"))
        .agg(F.count(F.lit(1)).alias("decided"), F.avg(hours).alias("mean_hours"))
    )
    return handled.join(decided, F.col("reviewer").eqNullSafe(F.col("_reviewer")), "left").select(
        "reviewer", "actions", "requests", F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided"), "mean_hours"
    )


def decision_turnaround(events: DataFrame) -> DataFrame:
    """Per request with actions: how many actions and status changes, and the hours
    from its first action to the latest status change (null if none was set).

    Hours come from the instants' microseconds, so they do not depend on the
    session time zone. One hash aggregation over the distinct actions.
    """
    is_set = F.col("action") == F.lit(P.SET_STATUS)
    micros = F.unix_micros("logged_at")
    per_request = distinct_events(events).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_set).alias("status_changes"),
        F.min(micros).alias("_first"),
        F.max_by(F.when(is_set, micros), F.when(is_set, F.col("seq"))).alias("_decided"),
    )
    hours = ((F.col("_decided") - F.col("_first")) / F.lit(3_600_000_000)).cast("double")
    return per_request.select("request_id", "actions", "status_changes", hours.alias("hours_to_latest_status"))


# Inference rules for extra sheet columns; \z is the very end, $ also matches before a last line break.
_INT_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _type_of_cells(cell: Column) -> Column:
    """The type that all values of a column read as, as an aggregate.

    ``bigint``, ``double``, ``boolean`` or ``string``, by the first rule that every cell passes
    which is not null or a null token; a column without values is ``double``.
    """
    v = null_tokens(cell.cast("string"))
    return (
        F.when(F.count(v) == 0, F.lit("double"))
        .when(F.bool_and(v.isNull() | (v.rlike(_INT_PATTERN) & v.try_cast("bigint").isNotNull())), F.lit("bigint"))
        .when(F.bool_and(v.isNull() | v.rlike(_DECIMAL_PATTERN)), F.lit("double"))
        .when(F.bool_and(v.isNull() | v.isin("True", "False")), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def inferred_types(table: DataFrame, columns: tuple[str, ...]) -> dict[str, str]:
    """The type of each of ``columns``, found in one pass over ``table``."""
    if not columns:
        return {}
    found = table.agg(*[_type_of_cells(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(columns)]).first()
    return dict(zip(columns, found))


def infer_types(table: DataFrame, table_name: str, text_columns: tuple[str, ...], skip: tuple[str, ...]) -> DataFrame:
    """Inferred type of every column of ``table`` after null tokens are removed.

    ``text_columns`` stay ``string``; ``skip`` columns are not reported. One aggregate pass.
    """
    reported = [c for c in table.columns if c not in skip]
    types = [F.lit("string") if c in text_columns else _type_of_cells(F.col(f"`{c}`")) for c in reported]
    summary = table.agg(F.count(F.lit(1)), *[t.alias(f"_{i}") for i, t in enumerate(types)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("inferred_type")) for i, c in enumerate(reported)]
    return summary.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.inferred_type"
    )
