"""Leaked credentials in whole texts, with false positives removed by a random forest.

Every long run of credential characters is a candidate. Its features are its length,
how often neighbouring characters change between letters, capitals and digits, how
much of it the corpus's frequent words cover, whether it looks like a path, and the
words before it. A random forest trained on labelled findings decides which
candidates are secrets. All of it runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisa.llm.corpus import stored, text_or_empty

SHORTEST = 16
#: Labelled findings that the forest learns from, at most, for each label.
MOST_LABELLED = 20_000
#: Frequent word parts that make up the dictionary.
DICTIONARY_SIZE = 300
#: Words before a candidate that often announce a secret, and that often announce something else.
SECRET_CUES = "token|secret|key|passw|pwd|credential|auth|bearer|apikey|private"
OTHER_CUES = "commit|sha|md5|checksum|hash|uuid|digest|revision|version|isbn|http"

FEATURES = (
    "length", "digits", "capitals", "changes", "distinct_share", "covered", "path_like", "secret_cue", "other_cue", "quoted",
)

_RUN = rf"[A-Za-z0-9_+/=-]{{{SHORTEST},}}"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``word`` number, ``value`` and the words ``before`` it."""
    words = docs.select("doc_id", F.split(text_or_empty(), r"\s+").alias("words"))
    long = F.filter(
        F.transform("words", lambda word, k: F.when(F.length(word) >= SHORTEST, k)), lambda k: k.isNotNull()
    )
    placed = words.select("doc_id", "words", F.explode(long).alias("word"))
    before = F.concat_ws(" ", F.get("words", F.col("word") - 3), F.get("words", F.col("word") - 2), F.get("words", F.col("word") - 1))
    own = F.get("words", F.col("word"))
    runs = placed.select("doc_id", "word", before.alias("before"), own.alias("own"))
    return runs.select(
        "doc_id", "word", "before", "own", F.explode(F.regexp_extract_all("own", F.lit(_RUN), F.lit(0))).alias("value")
    )


def frequent_parts(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """The word beginnings of four letters that most documents' first words share, as the dictionary."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\b[a-z]{4}"), F.lit(0))))
    counts = docs.select(words.alias("part")).groupBy("part").count()
    return [row.part for row in counts.orderBy(F.desc("count"), "part").limit(size).collect()]


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """``candidates`` with one column for each of :data:`FEATURES`."""
    value, before, length = F.col("value"), F.lower("before"), F.length("value")

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    changes = count(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])")
    parts = "|".join(dictionary) or "(?!)"
    announced = F.concat_ws(" ", before, F.lower(F.split_part("own", value, F.lit(1))))
    columns = {
        "length": length,
        "digits": count("[0-9]") / length,
        "capitals": count("[A-Z]") / length,
        "changes": changes / length,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), parts, "")) / length,
        "path_like": count("/") / length,
        "secret_cue": announced.rlike(SECRET_CUES),
        "other_cue": announced.rlike(OTHER_CUES),
        "quoted": F.col("own").rlike("[\"'`]"),
    }
    return candidates.withColumns({name: column.cast("double") for name, column in columns.items()})


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")


def fit_forest(findings: DataFrame, dictionary: list[str]) -> RandomForestClassificationModel | None:
    """Learn from labelled ``findings``: candidates with ``is_secret`` 0 or 1.

    At most :data:`MOST_LABELLED` of each label are used, in the order of a hash.
    Without findings of both labels there is nothing to tell apart, and no forest.
    """
    order = F.xxhash64("value", "before")
    of_label = [findings.where(F.col("is_secret") == k).orderBy(order).limit(MOST_LABELLED) for k in (0, 1)]
    rows = stored(with_features(of_label[0].union(of_label[1]), dictionary), "labelled-findings")
    if rows.select("is_secret").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=6, seed=1)
    return forest.fit(_assembler().transform(rows))


def find_credentials(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """The candidates of ``docs`` that the forest takes for secrets, with their ``probability``.

    One row for each: ``doc_id``, ``word`` (number of the word that holds it, from 0),
    ``value`` and ``probability``. Null and empty texts have none. If ``findings`` are empty or
    all have the same label, nothing is found. Repeated rows have their findings each time.
    """
    dictionary = frequent_parts(docs)
    forest = fit_forest(findings, dictionary)
    candidates = find_candidates(docs)
    if forest is None:
        return candidates.select("doc_id", "word", "value", F.lit(0.0).alias("probability")).limit(0)
    rated = forest.transform(_assembler().transform(with_features(candidates, dictionary)))
    probability = F.element_at(vector_to_array("probability"), 2)
    return rated.select("doc_id", "word", "value", probability.alias("probability")).where("probability >= 0.5")
