"""Cell-level cleaning shared by every loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisa.profile import MISSING_TOKENS, WHITESPACE_CLASS


def null_tokens(c: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Turn a cell that exactly equals a missing-value token into NULL; keep all other text."""
    return F.when(~c.isin(*tokens), c)


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space (not only ASCII spaces) from both ends."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def present(c: Column) -> Column:
    """True when the cell is not null and holds a character that is not white space."""
    not_ws = "[^" + WHITESPACE_CLASS[1:]
    return F.coalesce(c.rlike(not_ws), F.lit(False))
