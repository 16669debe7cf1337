"""Header conformance over the upload log.

Every uploaded sheet's header cells are matched to canonical column names through
the profile's aliases: a header is lower-cased, trimmed and its spaces turned into
``_``; scanning left to right, a cell takes the first canonical name it matches that
no earlier cell took. Other cells keep their header as written, with ``_2``, ``_3``
... when it repeats an earlier output name ignoring case.

The upload log is one row per sheet, so these jobs are small; they are still plain
DataFrame jobs (explode, join, window per sheet) so they scale with the number of
uploaded sheets, and the alias and required-column tables are fixed-size
configuration that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revisa.functions import trim_ws
from revisa.profile import DEFAULT_PROFILE, HEADER_OBSERVACAO_SG, HEADER_PARECER_SG, KIND_REQUESTS, Profile


def normalize_header_col(c):
    """Lower-case, strip Unicode white space, turn each ASCII space into ``_``."""
    return F.translate(trim_ws(F.lower(c)), " ", "_")


def _alias_table(spark: SparkSession, profile: Profile) -> DataFrame:
    return spark.createDataFrame(
        profile.alias_rows(), "kind string, target string, target_order int, normalized string"
    )


def _required_table(spark: SparkSession, profile: Profile) -> DataFrame:
    return spark.createDataFrame(
        profile.required_rows(), "kind string, missing_column string, contract_position int"
    )


def conform_columns(headers: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per header cell: sheet, 1-based position, header, normalized form, output name."""
    spark = headers.sparkSession
    cells = headers.select(
        "source_file", "kind", F.posexplode("header").alias("pos0", "header")
    ).select(
        "source_file",
        "kind",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "header",
        normalize_header_col(F.col("header")).alias("normalized"),
    )
    matched = cells.join(F.broadcast(_alias_table(spark, profile)), ["kind", "normalized"], "left")
    # Aliases of different targets are disjoint, so the first cell matching a target takes it.
    first_of_target = Window.partitionBy("source_file", "kind", "target").orderBy("position")
    taken = F.when(F.col("target").isNotNull() & (F.row_number().over(first_of_target) == 1), F.col("target"))
    resolved = matched.withColumn("renamed", taken)
    base = F.coalesce(F.col("renamed"), F.col("header"))
    cell = F.struct("position", "header", "normalized", "renamed", base.alias("base"))
    # A header row is short, so its names are settled one after the other in an array.
    sheets = resolved.groupBy("source_file", "kind").agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    named = sheets.withColumn("names", F.aggregate("cells", F.array().cast("array<string>"), _with_name))
    cells = named.select("source_file", "kind", "names", F.explode("cells").alias("cell"))
    position = F.row_number().over(Window.partitionBy("source_file", "kind").orderBy("cell.position"))
    return cells.select(
        "source_file",
        "cell.position",
        "cell.header",
        "cell.normalized",
        F.get("names", position - 1).alias("output_name"),
        "kind",
    )


def _with_name(names: Column, cell: Column) -> Column:
    """``names`` plus the next cell's name, numbered from _2 if an earlier one equals it ignoring case."""
    taken = F.transform(names, F.lower)
    numbered = F.transform(
        F.sequence(F.lit(2), F.size(names) + 2), lambda n: F.concat(cell["base"], F.lit("_"), n.cast("string"))
    )
    free = F.get(F.filter(numbered, lambda name: ~F.array_contains(taken, F.lower(name))), F.lit(0))
    is_free = cell["renamed"].isNotNull() | ~F.coalesce(F.array_contains(taken, F.lower(cell["base"])), F.lit(False))
    return F.concat(names, F.array(F.when(is_free, cell["base"]).otherwise(free)))


def require_columns(headers: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per (sheet, required column) that the sheet lacks after conformance."""
    spark = headers.sparkSession
    conformed = conform_columns(headers, profile).select(
        "source_file", "kind", F.col("output_name").alias("missing_column")
    )
    needed = headers.select("source_file", "kind").join(
        F.broadcast(_required_table(spark, profile)), "kind"
    )
    return needed.join(conformed, ["source_file", "kind", "missing_column"], "left_anti").select(
        "source_file", "kind", "missing_column", "contract_position"
    )


def header_layouts(headers: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct (kind, conformed layout) with sheet count, first sheet and validity."""
    conformed = conform_columns(headers, profile)
    layouts = conformed.groupBy("source_file", "kind").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "output_name"))), lambda s: s["output_name"]
        ).alias("layout")
    )
    gaps = require_columns(headers, profile).select("source_file", "kind").distinct().withColumn("_gap", F.lit(True))
    # Sheets with an empty header list have no cells; give them an empty layout.
    all_sheets = headers.select("source_file", "kind").join(layouts, ["source_file", "kind"], "left").select(
        "source_file", "kind", F.coalesce("layout", F.array().cast("array<string>")).alias("layout")
    )
    return (
        all_sheets.join(gaps, ["source_file", "kind"], "left")
        .groupBy("kind", "layout")
        .agg(
            F.count(F.lit(1)).alias("sheets"),
            F.min("source_file").alias("first_file"),
            (~F.bool_or(F.coalesce("_gap", F.lit(False)))).alias("valid"),
        )
    )


def decision_column_flags(headers: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per request sheet, whether it carries the office's verdict and note columns."""
    conformed = conform_columns(headers.where(F.col("kind") == KIND_REQUESTS), profile)
    return conformed.groupBy("source_file").agg(
        F.bool_or(F.col("output_name") == F.lit(HEADER_PARECER_SG)).alias("has_parecer_sg"),
        F.bool_or(F.col("output_name") == F.lit(HEADER_OBSERVACAO_SG)).alias("has_observacao_sg"),
    )


class MissingColumnsError(ValueError):
    """Raised when loaded sheets lack required columns; the message names every gap."""


def validate_loaded_sheets(
    headers: DataFrame,
    loaded_files: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
) -> None:
    """Fail with one error naming every gap of the sheets that hold rows.

    ``loaded_files`` has the columns ``source_file`` and ``kind`` (the sheets present in
    the data tables; a history and a request sheet may have the same name). Only the gap rows reach the driver: at most six per sheet.
    """
    gaps = (
        require_columns(headers, profile)
        .join(loaded_files.select("source_file", "kind").distinct(), ["source_file", "kind"], "left_semi")
        .orderBy("kind", "source_file", "contract_position")
        .collect()
    )
    if gaps:
        by_sheet: dict[tuple[str, str], list[str]] = {}
        for row in gaps:
            by_sheet.setdefault((row.kind, row.source_file), []).append(row.missing_column)
        detail = "; ".join(f"{kind} sheet {name}: {', '.join(cols)}" for (kind, name), cols in by_sheet.items())
        raise MissingColumnsError(f"required columns missing: {detail}")
