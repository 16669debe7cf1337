"""Labelled credential findings, derived from the corpus where no one has labelled any.

The format of a value and the words that announce it decide. Null and empty texts have no
findings; repeated rows have theirs each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import read_table, stored, text_or_empty
from revisa.llm.credentials import find_candidates, find_credentials

_RANDOM = r"(?=\S*[0-9])(?=\S*[a-z])"
_SECRET = "(?:token|secret|key|passw(?:or)?d|passphrase|pwd|credentials?|auth|authorization|bearer)"
_OTHER = "(?:commit|sha-?[0-9]*|md5|checksum|hash|uuid|guid|digest|revision|rev|etag|fingerprint)"
#: What may stand between a word and the value that it announces.
_LINK = r"(?:[^a-z0-9]{1,6}(?:is[^a-z0-9]{1,3})?)"

#: Secrets by format, in any case. Each is sought at the end of the words before a value and the value.
KEY_FORMATS = {
    "cloud access key": r"\b(?:akia|asia)[a-z0-9]{16}",
    "code host token": r"\b(?:gh[pousr]_[a-z0-9]{30,}|github_pat_\w{22,}|glpat-[\w-]{20,})",
    "service key": rf"\b[srp]k[-_]{_RANDOM}[\w-]{{20,}}",
    "chat token": rf"\bxox[abeoprs]-{_RANDOM}[a-z0-9-]{{10,}}",
    "map key": r"\baiza[\w-]{35}",
    "web token": r"\beyj[\w-]{8,}(?:\.[\w-]+){0,2}=*",
    "announced hex": rf"{_SECRET}{_LINK}[0-9a-f]{{32,}}",
    "announced value": rf"{_SECRET}{_LINK}{_RANDOM}[\w+/=-]{{16,}}",
}
#: Values that other words announce are no secrets, whatever they look like.
ANNOUNCED_OTHERWISE = rf"\b{_OTHER}{_LINK}[\w+/=-]{{16,}}"
#: Digits that could be a key or a checksum when no word tells which.
UNDECIDED = r"(?=\S*[a-f])[0-9a-f]{32,}"
_KEY_BLOCK = r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]+)"


def _private_key_lines(docs: DataFrame) -> DataFrame:
    """The candidates that stand in private key blocks, by document."""
    blocks = docs.where(F.contains(text_or_empty(), F.lit("PRIVATE KEY-----")))
    blocks = blocks.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_KEY_BLOCK), F.lit(1))).alias("text"))
    return find_candidates(blocks).select("doc_id", "value", F.lit("private key").alias("block")).distinct()


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Candidates of ``docs`` with their ``format`` and ``is_secret``, by format and announcing words.

    Candidates that neither decides are left out.
    """
    shown = F.concat_ws(" ", "before", F.concat(F.split_part("own", F.col("value"), F.lit(1)), "value"))

    def ends_with(pattern: str) -> Column:
        return F.col("shown").rlike(f"(?i)(?:{pattern})$")

    formats = F.coalesce("block", *(F.when(ends_with(p), F.lit(name)) for name, p in KEY_FORMATS.items()))
    found = find_candidates(docs).join(_private_key_lines(docs), ["doc_id", "value"], "left").withColumn("shown", shown)
    found = found.withColumn("format", F.when(~ends_with(ANNOUNCED_OTHERWISE), formats))
    decided = F.col("format").isNotNull() | ends_with(ANNOUNCED_OTHERWISE) | ~F.col("value").rlike(f"(?i)^{UNDECIDED}$")
    return found.where(decided).withColumn("is_secret", F.col("format").isNotNull().cast("int")).drop("shown", "block")


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents of the corpus, learnt from its own labelled findings."""
    docs = read_table(spark, folder, "documents")
    return find_credentials(docs, stored(labelled_findings(docs), "labelled-candidates"))
