"""Column expressions: key parsing, null tokens, verdict classes and display labels.

Every function here maps ``Column -> Column`` and compiles to built-in Spark SQL
expressions, so it stays inside whole-stage code generation.
"""

from revisa.functions.cells import null_tokens, present, trim_ws
from revisa.functions.keys import clean_key, with_clean_key
from revisa.functions.labels import (
    classify_verdict,
    percent_label,
    period_key,
    period_part,
    problem_label,
    problem_upper_is,
    verdict_label,
)

__all__ = [
    "classify_verdict",
    "clean_key",
    "null_tokens",
    "percent_label",
    "period_key",
    "period_part",
    "present",
    "problem_label",
    "problem_upper_is",
    "trim_ws",
    "verdict_label",
    "with_clean_key",
]
