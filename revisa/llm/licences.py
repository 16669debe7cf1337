"""Licences named in whole texts, found by ordered signature rules.

A text is reduced to its lower-case words. Each rule is a regular expression over the
words with a keyword: only texts that hold a cue reach the rules, and only rules whose
keyword stands in the text are tried. Where detections overlap, one that lies inside
another of higher priority is suppressed, so ``apache license version 2 0`` leaves no
separate ``apache license``.

Base phrases are always reported, whatever the other rules find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisa.llm.corpus import read_table, text_or_empty

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licences: label, a keyword that begins a word, and how the name is written, in lower-case words.
NAMES = (
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser (?:general public licen[cs]e|gpl)"),
    ("lgpl", "library general", "gnu library general public licen[cs]e"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "general public", "gnu general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("mit", "mit ", "mit (?:x11 )?licen[cs]e"),
    ("mit", "expat", "expat licen[cs]e"),
    ("bsd", "bsd", "(?:new |modified |simplified )?bsd (?:[0-4] clause(?: licen[cs]e)?|licen[cs]e)"),
    ("isc", "isc ", "isc licen[cs]e"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("cddl", "common development", "common development and distribution licen[cs]e"),
    ("cpl", "common public", "common public licen[cs]e"),
    ("eupl", "european union", "european union public licen[cs]e"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("zlib", "zlib", "zlib (?:libpng )?licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("python", "python software", "python software foundation licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ofl", "open font", "(?:sil )?open font licen[cs]e"),
    ("gfdl", "free documentation", "gnu free documentation licen[cs]e"),
    ("odbl", "open database", "open database licen[cs]e"),
    ("odc-by", "open data", "open data commons attribution licen[cs]e"),
    ("unlicense", "unlicense", "unlicense"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "creative", "creative commons zero"),
    ("cc-by-nc-nd", "cc ", "cc by nc nd"),
    ("cc-by-nc-sa", "cc ", "cc by nc sa"),
    ("cc-by-nc", "cc ", "cc by nc"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "cc ", "cc by nd"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "cc ", "cc by sa"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
)

#: Ways to state a licence, strongest first, with the confidence each deserves.
STATEMENTS = (
    ("(?:is |are )?(?:re)?licensed under (?:the )?(?:terms of the )?(?:{name})(?: version)?(?: v?[0-9]+(?: [0-9]+)*)?", 0.95),
    ("(?:released|distributed|published|available) under (?:the )?(?:{name})(?: version)?(?: v?[0-9]+(?: [0-9]+)*)?", 0.95),
    ("under the terms of (?:the )?(?:{name})(?: version)?(?: v?[0-9]+(?: [0-9]+)*)?", 0.9),
    ("(?:{name}) (?:version |v)[0-9]+(?: [0-9]+)*(?: or (?:any )?later(?: version)?)?", 0.8),
    ("(?:{name}) [0-9]+(?: [0-9]+)+", 0.7),
    ("(?:{name})", 0.5),
)

#: Short names and SPDX identifiers, in lower-case words: label, a keyword that begins a word, pattern without version.
IDENTIFIERS = (
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("apache", "apache", "apache"),
    ("mit", "mit", "mit(?: 0)?"),
    ("bsd", "bsd", "bsd(?: [0-4] clause)?"),
    ("bsd", "0bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("cddl", "cddl", "cddl"),
    ("cpl", "cpl", "cpl"),
    ("eupl", "eupl", "eupl"),
    ("artistic", "artistic", "artistic"),
    ("zlib", "zlib", "zlib"),
    ("boost", "bsl", "bsl"),
    ("python", "psf", "psf"),
    ("python", "python", "python"),
    ("php", "php", "php"),
    ("ofl", "ofl", "ofl"),
    ("gfdl", "gfdl", "gfdl"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "odc", "odc by"),
    ("unlicense", "unlicense", "unlicense"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("cc0", "cc0", "cc0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by"),
)

_VERSION = "(?: version)?(?: v?[0-9][0-9 ]{0,8})?(?: only| or later)?"
_OTHER = f"(?:{'|'.join(name for _, _, name in IDENTIFIERS)}){_VERSION}(?: with [0-9a-z ]{{1,60}})? (?:or|and) "
#: Up to three names before the one sought, as in ``MIT OR Apache-2.0``. Looking back allows no repeated
#: groups; longer lists are read by ``LONG_LIST``.
_OTHERS = f"(?:{_OTHER}(?:{_OTHER}(?:{_OTHER})?)?)?"
_UNDER = "under (?:the )?(?:terms of (?:the )?)?(?:either )?"
#: Words after which a short name alone states a licence, with the confidence.
INTRODUCTIONS = (
    ("spdx license identifier ", 1.0),
    (f"(?:re)?licensed {_UNDER}", 0.95),
    (f"(?:released|distributed|published|available) {_UNDER}", 0.9),
)
#: A statement that lists more names than the rules for single ones look back on. What is repeated
#: gives nothing back, so that the time stays in proportion to the list.
LONG_LIST = (
    f" (?:{'|'.join(words for words, _ in INTRODUCTIONS)})(?:{_OTHER}){{4,}}+"
    f"(?:(?:{'|'.join(name for _, _, name in IDENTIFIERS)}){_VERSION}(?= ))?"
)
#: Names of programs too, which may stand after the last introduction without a licence being meant.
PROGRAMS = ("apache", "php", "python", "postgresql", "openssl", "zlib", "artistic", "boost")
#: Short names that mean a licence wherever its version follows.
VERSIONED = ("apache", "mpl", "epl", "cddl", "eupl", "ofl", "gfdl", "odbl")

#: Wording of licence texts that do not name themselves: label, keyword, pattern.
WORDING = (
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "purpose with", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "as is without", "this software is provided as is without any express or implied warranty"),
    ("public-domain", "public domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("proprietary", "rights reserved", "all rights reserved"),
)

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
#: Every rule and base phrase needs one of these in the text, or one of the phrases.
CUES = ("licen", "spdx", "gpl", "clause", "cc0", "hereby", "permission", "redistribution", "warranty", "reserved")
#: Patterns over words; in the text, anything but words may stand between them.
CUE_PHRASES = (
    "cc by", "creative commons", "public domain", "(?:released|distributed|published|available) under", f"(?:{'|'.join(VERSIONED)}) [0-9]",
)
#: Words of a long text that are searched at once, and the words before and after that they are
#: searched with. No rule spans so many.
WINDOW, AROUND = 2000, 100
_BASE, _OWN = 0, 1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[int, int, str, str, str, float]]:
    """All rules in order of priority: layer, priority, label, keyword, pattern, confidence."""
    short = [
        # The name is sought first, as looking back takes longer.
        (label, keyword, f"(?={name} )(?<= {words}{_OTHERS})(?:{name}){_VERSION}", confidence)
        for words, confidence in INTRODUCTIONS
        for label, keyword, name in IDENTIFIERS
        if words != INTRODUCTIONS[-1][0] or label not in PROGRAMS
    ]
    versioned = [(name, name, f"{name} [0-9] [0-9](?! [0-9])", 0.6) for name in VERSIONED]
    own = short + [
        (label, keyword, statement.format(name=name), confidence)
        for statement, confidence in STATEMENTS
        for label, keyword, name in NAMES
    ] + versioned + [(label, keyword, pattern, 0.9) for label, keyword, pattern in WORDING]
    base = [(label, phrase, phrase, 1.0) for phrase, label in BASE_PHRASES.items()]
    return [
        (layer, priority, label, keyword, f" (?:{pattern})(?= )", confidence)
        for layer, rules in ((_BASE, base), (_OWN, own))
        for priority, (label, keyword, pattern, confidence) in enumerate(rules)
    ]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(match: Column) -> Column:
    """Places of one rule from what it ``found`` and the text ``between``.

    Each word has a space before it, so spaces count words.
    """
    rule, kind = match["rule"], "array<struct<layer:int,priority:int,label:string,confidence:double,start:int,end:int>>"

    def add(state: Column, k: Column) -> Column:
        start = state["word"] + _spaces(F.get(match["between"], k))
        end = start + _spaces(F.get(match["found"], k))
        named = [rule[name].alias(name) for name in ("layer", "priority", "label", "confidence")]
        place = F.struct(*named, start.alias("start"), end.alias("end"))
        return F.struct(F.concat(state["places"], F.array(place)).alias("places"), end.alias("word"))

    nothing = F.struct(F.array().cast(kind).alias("places"), F.lit(0).alias("word"))
    return F.aggregate(F.sequence(F.lit(0), F.size(match["found"]) - 1), nothing, add, lambda state: state["places"])


def _listed(words: Column) -> Column:
    """Labels of all names in long lists of licences."""
    names = F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.lit(f" (?:{name}){_VERSION}(?: with | or | and | ?\\z)").alias("pattern"))
            for label, _, name in IDENTIFIERS
        )
    )
    lists = F.regexp_extract_all(words, F.lit(LONG_LIST), F.lit(0))
    return F.flatten(F.transform(lists, lambda found: F.transform(F.filter(names, lambda n: F.rlike(found, n["pattern"])), lambda n: n["label"])))


def _windows(words: Column) -> Column:
    """A text's words in windows, so that the work grows with the text's length.

    ``start`` is the first word of a window's own, ``first`` the first in ``words``, which have a
    space before and after each.
    """

    def window(start: Column) -> Column:
        first = F.greatest(start - AROUND, F.lit(0))
        shown = F.array_join(F.slice(words, first + 1, start - first + WINDOW + AROUND), " ")
        return F.struct(start.alias("start"), first.alias("first"), F.concat(F.lit(" "), shown, F.lit(" ")).alias("words"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(WINDOW)), window)


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with the licences it names.

    ``n_base`` counts the places of base phrases, ``first_word`` and ``last_word`` are
    the first and last word number at which one starts. ``score`` is the confidence of
    the surest detection, 0 without any. A null text counts as empty, repeated rows have a row each,
    and texts may be of any length.
    """
    rules = F.array(
        *(
            F.struct(*(F.lit(v).alias(n) for n, v in zip(("layer", "priority", "label", "keyword", "pattern", "confidence"), r)))
            for r in signature_rules()
        )
    )
    text = text_or_empty()
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_WORD), F.lit(0))
    # A column of its own, so that it is made once for all cues.
    texts = docs.select("doc_id", text.alias("text"), F.lower(text).alias("lower"))
    is_cued = F.col("lower").rlike("|".join(CUE_PHRASES).replace(" ", f"{_BETWEEN}+"))
    for cue in CUES:
        is_cued = is_cued | F.contains("lower", F.lit(cue))
    cued = texts.select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
        F.when(is_cued, words).alias("words"),
    )
    searched = cued.select("doc_id", "n_words", _windows(F.col("words")).alias("windows"))

    def places(window: Column) -> Column:
        words = window["words"]
        tried = F.filter(rules, lambda r: F.contains(words, F.concat(F.lit(" "), r["keyword"])) & F.rlike(words, r["pattern"]))
        matched = F.transform(
            tried,
            lambda r: F.struct(
                r.alias("rule"),
                F.regexp_extract_all(words, r["pattern"], F.lit(0)).alias("found"),
                F.split(words, r["pattern"], -1).alias("between"),
            ),
        )
        return F.flatten(F.transform(matched, _detections))

    detected = searched.select(
        "doc_id",
        "n_words",
        F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["first"].alias("first"), places(w).alias("places"))).alias("windows"),
        F.flatten(F.transform("windows", lambda w: _listed(w["words"]))).alias("listed"),
    )

    def kept_of(window: Column) -> Column:
        """What starts in a window's own words and no rule of higher priority contains, by its first word."""

        def suppressed(d: Column) -> Column:
            return F.exists(
                window["places"],
                lambda e: (e["layer"] == _OWN) & (e["priority"] < d["priority"]) & (e["start"] <= d["start"]) & (e["end"] >= d["end"]),
            )

        def stays(d: Column) -> Column:
            start = d["start"] + window["first"]
            return (start >= window["start"]) & (start < window["start"] + WINDOW) & ((d["layer"] == _BASE) | ~suppressed(d))

        named = ("layer", "label", "confidence")
        return F.transform(
            F.filter(window["places"], stays),
            lambda d: F.struct(*[d[name].alias(name) for name in named], (d["start"] + window["first"]).alias("start")),
        )

    found = detected.select("doc_id", "n_words", "listed", F.flatten(F.transform("windows", kept_of)).alias("found"))
    kept = found.select(
        "doc_id",
        "n_words",
        F.coalesce("listed", F.array().cast("array<string>")).alias("listed"),
        F.filter("found", lambda d: d["layer"] == _BASE).alias("base"),
        F.filter("found", lambda d: d["layer"] == _OWN).alias("own"),
    )
    no_labels = F.array().cast("array<string>")
    base_labels = F.coalesce(F.transform("base", lambda d: d["label"]), no_labels)
    own_labels = F.coalesce(F.transform("own", lambda d: d["label"]), no_labels)
    surest = F.array_max(F.transform(F.concat("base", "own"), lambda d: d["confidence"]))
    return kept.select(
        "doc_id",
        "n_words",
        F.greatest(F.size("base"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["start"])).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(F.array_union(base_labels, own_labels), F.col("listed"))), ",").alias("labels"),
        F.coalesce(surest, F.lit(0.0)).alias("score"),
    )


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document of the corpus."""
    return find_licences(read_table(spark, folder, "documents"))
