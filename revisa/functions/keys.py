"""Student-number parsing.

A typed student number is valid when, after trimming white space, it is a decimal
number: optional sign, digits with an optional fraction (or a fraction alone) and
an optional exponent. Its value is truncated toward zero and must fit a signed
64-bit integer. A missing-value token (and null) is invalid.

The parse works on the digit string rather than through a floating-point or
decimal cast: a double corrupts numbers above 2**53, a fixed-scale decimal rounds
long fractions up (``1002.99999999999999999999`` would become 1003) and a huge
exponent would make a decimal cast build an enormous number. Every step is a
built-in expression bounded by the length of the cell.

Cells that are a plain run of at most 18 digits take a direct cast, cells without
a digit are rejected at once, and trimmed short decimals without exponent cast
their integer digits; only the others go through the full parse. Each intermediate (the trimmed text, its parts, the significant digits) is bound
once as a lambda variable (``transform(array(x), v -> ...)``) and then used freely.
Written as plain nested expressions, every use would copy the expression below it,
and a filter on the key that Catalyst pushes down would inline those copies into an
expression too large to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisa.functions.cells import null_tokens, trim_ws

# \z is the very end; $ would also match before a line terminator there.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exponents longer than this many digits are clamped; any such value is out of range
# (or truncates to zero) whatever its digits.
_MAX_EXP_DIGITS = 9
# 2**63 has 19 digits, so an integer part with more digits is out of range.
_MAX_INT_DIGITS = 19
_PLAIN_DIGITS = r"^[0-9]{1,18}\z"
_SHORT_DECIMAL = r"^([+-]?[0-9]{1,18})(\.[0-9]*)?\z"



def _let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def clean_key(raw: Column) -> Column:
    """Parse a typed student number into ``bigint``; NULL when it cannot be read."""

    def parts(t: Column) -> Column:
        return F.struct(
            F.coalesce(t.rlike(NUMBER_PATTERN), F.lit(False)).alias("ok"),
            (F.substring(t, 1, 1) == F.lit("-")).alias("neg"),
            F.regexp_extract(t, r"^[+-]?([0-9]*)", 1).alias("int"),
            F.regexp_extract(t, r"^[+-]?[0-9]*\.([0-9]*)", 1).alias("frac"),
            F.regexp_extract(t, r"[eE]([+-]?[0-9]+)\z", 1).alias("exp"),
        )

    def located(p: Column) -> Column:
        exp_digits = F.regexp_replace(p["exp"], r"^[+-]?0*", "")
        clamp = F.when(F.substring(p["exp"], 1, 1) == F.lit("-"), F.lit(-(10**_MAX_EXP_DIGITS))).otherwise(
            F.lit(10**_MAX_EXP_DIGITS)
        )
        exponent = (
            F.when(p["exp"] == F.lit(""), F.lit(0))
            .when(F.length(exp_digits) > _MAX_EXP_DIGITS, clamp)
            .otherwise(p["exp"].cast("bigint"))
            .cast("bigint")
        )
        digits = F.concat(p["int"], p["frac"])
        return _let(
            F.struct(digits.alias("digits"), F.regexp_replace(digits, r"^0+", "").alias("sig")),
            lambda d: F.struct(
                p["ok"].alias("ok"),
                p["neg"].alias("neg"),
                d["sig"].alias("sig"),
                # Position of the decimal point counted from the first significant digit.
                (F.length(p["int"]).cast("bigint") + exponent - (F.length(d["digits"]) - F.length(d["sig"]))).alias(
                    "point"
                ),
            ),
        )

    def value(q: Column) -> Column:
        magnitude = F.rpad(q["sig"], q["point"].cast("int"), "0")
        signed = F.when(q["neg"], F.concat(F.lit("-"), magnitude)).otherwise(magnitude)
        return (
            F.when(~q["ok"], F.lit(None))
            .when(q["sig"] == F.lit(""), F.lit(0))
            .when(q["point"] <= 0, F.lit(0))
            .when(q["point"] > _MAX_INT_DIGITS, F.lit(None))
            .otherwise(signed.try_cast("bigint"))
            .cast("bigint")
        )

    trimmed = trim_ws(null_tokens(raw))
    full = _let(_let(_let(trimmed, parts), located), value)
    integer_part = F.regexp_extract(trimmed, _SHORT_DECIMAL, 1)
    return (
        # Most cells are plain digit runs; up to 18 digits always fit 64 bits.
        F.when(raw.rlike(_PLAIN_DIGITS), raw.try_cast("bigint"))
        .when(~F.coalesce(raw.rlike("[0-9]"), F.lit(False)), F.lit(None).cast("bigint"))
        # A short decimal without exponent truncates to its signed integer digits.
        .when(integer_part != F.lit(""), integer_part.try_cast("bigint"))
        .otherwise(full)
    )


def with_clean_key(df: DataFrame, raw: str, out: str = "nusp") -> DataFrame:
    """``df`` plus ``out``: the parsed ``bigint`` student number of column ``raw``, or NULL."""
    return df.withColumn(out, clean_key(F.col(raw)))
