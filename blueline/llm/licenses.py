"""License notices in texts, found by ordered signature rules.

A text is first reduced to its words, each after one space.  Rules are
regular expressions over such text; a rule runs only where its keyword
occurs.  Rules are ordered: where a rule's match lies within one of an
earlier rule, it is suppressed, so the more precise reading wins.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything that is not a word: ASCII other than letters and digits.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Words that show a label wherever they stand one after the other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_VERSION = " (?:version |v ?|ver )?"

#: Licenses with versions: label, name, versions.
_VERSIONED = [
    ("agpl", "affero general public licen[sc]e", ["3", "1"]),
    ("lgpl", "(?:lesser|library) general public licen[sc]e", ["3", "2 1", "2"]),
    ("gpl", "general public licen[sc]e", ["3", "2", "1"]),
    ("gfdl", "free documentation licen[sc]e", ["1 3", "1 2", "1 1"]),
    ("apache", "apache(?: software)? licen[sc]e", ["2", "1 1", "1 0"]),
    ("mpl", "mozilla public licen[sc]e", ["2", "1 1", "1 0"]),
    ("epl", "eclipse public licen[sc]e", ["2", "1 0"]),
    ("cddl", "common development and distribution licen[sc]e", ["1 1", "1 0"]),
    ("eupl", "european union public licen[sc]e", ["1 2", "1 1", "1 0"]),
    ("artistic", "artistic licen[sc]e", ["2", "1 0"]),
    ("osl", "open software licen[sc]e", ["3", "2 1", "2 0", "1 1", "1 0"]),
    ("afl", "academic free licen[sc]e", ["3", "2 1", "2 0", "1 2", "1 1"]),
    ("lppl", "latex project public licen[sc]e", ["1 3c", "1 3a", "1 2", "1 1", "1 0"]),
    ("ofl", "(?:sil )?open font licen[sc]e", ["1 1", "1 0"]),
    ("zpl", "zope public licen[sc]e", ["2 1", "2 0", "1 1"]),
    ("psf", "python software foundation licen[sc]e", ["2"]),
    ("bsl", "boost software licen[sc]e", ["1 0"]),
    ("odbl", "open (?:data commons open )?database licen[sc]e", ["1 0"]),
]

#: Short identifiers as they stand in file headers: prefix, versions.
_IDENTIFIERS = [
    ("agpl", ["3 0", "1 0"]), ("lgpl", ["3 0", "2 1", "2 0"]), ("gpl", ["3 0", "2 0", "1 0"]), ("apache", ["2 0", "1 1", "1 0"]),
    ("mpl", ["2 0", "1 1", "1 0"]), ("epl", ["2 0", "1 0"]), ("cddl", ["1 1", "1 0"]), ("eupl", ["1 2", "1 1", "1 0"]),
    ("artistic", ["2 0", "1 0"]), ("bsl", ["1 0"]), ("bsd", ["2 clause", "3 clause", "4 clause"]), ("mit", []), ("isc", []),
    ("zlib", []), ("unlicense", []), ("0bsd", []), ("wtfpl", []), ("ofl", ["1 1"]), ("cc0", ["1 0"]),
]

#: Further notices: label, keyword, expression.
_NOTICES = [
    ("mit", "mit", "(?:licensed |released |distributed |available )?(?:under )?(?:the )?mit(?: x11)? licen[sc]e"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "isc", "(?:the )?isc licen[sc]e"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software"),
    ("bsd-3", "endorse", "neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-3", "endorse", "may be used to endorse or promote products"),  # after names of any length
    ("bsd-2", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-4", "bsd", "(?:4|four) clause bsd licen[sc]e"), ("bsd-3", "bsd", "(?:3|three) clause bsd licen[sc]e"),
    ("bsd-2", "bsd", "(?:2|two) clause bsd licen[sc]e"), ("bsd-3", "bsd", "(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd-2", "bsd", "(?:simplified|freebsd) bsd licen[sc]e"), ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e"), ("wtfpl", "do what the", "do what the fuck you want to public licen[sc]e"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("cc0", "cc0", "cc0(?: public domain dedication)?"), ("proprietary", "all rights reserved", "all rights reserved"),
    ("proprietary", "confidential", "(?:proprietary and confidential|confidential and proprietary)"),
]

#: Terms of Creative Commons licenses in short and long form.
_TERMS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative|ative works|atives|s)?", "sa": "share ?alike"}


def signature_rules() -> list[tuple[str, str, str]]:
    """All rules in order, as (label, keyword, expression)."""
    later = "(?: or (?:any |at your option any )?later(?: version)?)?"
    rules = []
    for terms in (("by", "nc", "sa"), ("by", "nc", "nd"), ("by", "nc"), ("by", "sa"), ("by", "nd"), ("by",)):
        label, short = "cc-" + "-".join(terms), " ".join(terms)
        long = " ".join(_TERMS[term] for term in terms)
        for version in ("4", "3", "2 5", "2", "1", ""):
            name = f"{label}-{version.replace(' ', '.')}" if version else label
            rules += [(name, "cc " + short, f"cc {short} {version}(?: 0)?" if version else f"cc {short}"),
                      (name, "creative commons", f"creative commons {long}(?: licen[sc]e)?"
                       + (f"{_VERSION}{version}(?: 0)?" if version else ""))]
            if version:
                rules.append((name, "creative commons", f"creative commons {long} {version}(?: 0)? [a-z]+ licen[sc]e"))
    for label, name, versions in _VERSIONED:
        keyword = "licen" if "(?" in name.split(" ")[0] else name.split(" ")[0].split("(")[0]
        rules += [(f"{label}-{version.replace(' ', '.')}", keyword, f"(?:gnu )?{name}{_VERSION}{version}(?: 0)?{later}")
                  for version in versions]
        rules.append((label, keyword, f"(?:gnu )?{name}"))
    for label, versions in _IDENTIFIERS:
        rules += [(f"{label}-{version.removesuffix(' clause').removesuffix(' 0').replace(' ', '.')}", "spdx",
                   f"spdx license identifier {label} {version}(?: only| or later)?") for version in versions]
        rules.append((label, "spdx", f"spdx license identifier {label}"))
    return rules + _NOTICES


def _word_text(text: str) -> Column:
    """The words of a text, each after one space, with a space at the end."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), _BREAKS, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _spans(matches: Column, gaps: Column) -> Column:
    """Start, end and number of words of each match, from the matches and the texts between them.

    Positions add up from match to match.  Arrays grow by copying, so they
    are built in runs of 256 matches: the time stays in step with the text.
    """
    none = F.array().cast("array<struct<start:int,end:int,words:int>>")

    def add_match(done: Column, k: Column) -> Column:
        match, start = F.get(matches, k), done.at + F.length(F.get(gaps, k))
        end = start + F.length(match)
        span = F.struct(start.alias("start"), end.alias("end"), _spaces(match).alias("words"))
        return F.struct(end.alias("at"), F.concat(done.found, F.array(span)).alias("found"))

    def add_run(done: Column, k: Column) -> Column:
        run = F.sequence(k, F.least(k + 255, F.size(matches) - 1))
        before = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("found"))
        return F.concat(done, F.array(F.aggregate(run, before, add_match)))

    runs = F.when(F.size(matches) > 0, F.sequence(F.lit(0), F.size(matches) - 1, F.lit(256))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(runs, F.array(F.struct(F.lit(0).alias("at"), none.alias("found"))), add_run,
                       lambda done: F.flatten(F.transform(done, lambda run: run.found)))


def _detections(text: Column) -> Column:
    """Matches of all rules: ``start``, ``rank``, ``end``, ``words``, ``label``."""
    rules = F.array(*(F.struct(F.lit(k).alias("rank"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(f" {expression}(?= )").alias("expression"))
                      for k, (label, keyword, expression) in enumerate(signature_rules())))
    gated = F.filter(rules, lambda rule: F.contains(text, rule.keyword))
    searched = F.transform(gated, lambda rule: F.struct(
        rule["rank"].alias("rank"), rule.label.alias("label"), F.regexp_extract_all(text, rule.expression, F.lit(0)).alias("matches"),
        F.split(text, rule.expression, -1).alias("gaps")))
    return F.flatten(F.transform(searched, lambda rule: F.transform(_spans(rule.matches, rule.gaps), lambda span: F.struct(
        span.start.alias("start"), rule["rank"].alias("rank"), span.end.alias("end"), span.words.alias("words"),
        rule.label.alias("label")))))


def _unsuppressed(found: Column) -> Column:
    """Distinct ``labels`` and number of ``words`` of the matches that no match of an earlier rule contains.

    One pass in order of start: only matches that have not ended yet can
    contain the next one, and each rule has at most one of them.
    """
    def step(done: Column, x: Column) -> Column:
        inside = F.exists(done.open, lambda y: (y["rank"] < x["rank"]) & (y.end >= x.end))
        still_open = F.filter(done.open, lambda y: y.end > x.start)
        return F.struct(
            F.concat(still_open, F.array(F.struct(x["rank"].alias("rank"), x.end.alias("end")))).alias("open"),
            F.when(inside, done.labels).otherwise(F.array_union(done.labels, F.array(x.label))).alias("labels"),
            (done.words + F.when(inside, 0).otherwise(x.words)).alias("words"))

    none = F.struct(F.array().cast("array<struct<rank:int,end:int>>").alias("open"),
                    F.array().cast("array<string>").alias("labels"), F.lit(0).alias("words"))
    return F.aggregate(F.array_sort(found), none, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in each text.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and
    ``last_word``: how often the phrases of ``PHRASES`` stand in the text,
    and the first and last word at which one starts; ``base_labels``, their
    labels; ``labels``, with those of all signature rules; and ``score``, the
    share of the text's words that notices make up.  A missing text counts
    as empty: no words, no labels and a score of 0.
    """
    text = F.col("__words")
    rows = docs.select("doc_id", _word_text("text").alias("__words"))
    keywords = "|".join(sorted({keyword for _, keyword, _ in signature_rules()} - {"mit", "isc", "bsd"}) + [" mit ", " isc ", " bsd "])
    rows = rows.select("doc_id", (_spaces(text) - 1).cast("long").alias("n_words"), F.when(
        text.rlike(f"(?i){keywords}"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).alias("__words"))

    places, labels = [], []
    for phrase, label in PHRASES.items():
        gaps = F.split(text, f" {phrase}(?= )", -1)
        count = F.coalesce(F.size(gaps) - 1, F.lit(0))
        found = F.when((count > 0) & text.isNotNull(), F.struct(
            count.alias("n"), _spaces(F.get(gaps, F.lit(0))).alias("first"),
            (F.col("n_words") + 1 - _spaces(F.element_at(gaps, -1)) - len(phrase.split(" "))).alias("last")))
        places.append(found)
        labels.append(F.when(found.isNotNull(), F.lit(label)))
    rows = (rows.withColumn("__base", F.array_compact(F.array(*places))).withColumn("__base_labels", F.array_compact(F.array(*labels)))
            .withColumn("__found", F.when(text.isNotNull(), _detections(text))))
    rows = rows.withColumn("__kept", _unsuppressed(F.col("__found")))
    own = F.coalesce("__kept.labels", F.array().cast("array<string>"))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    return rows.select(
        "doc_id", "n_words", F.aggregate("__base", F.lit(0).cast("long"), lambda total, x: total + x.n).alias("n_base"),
        F.array_min(F.transform("__base", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("__base", lambda x: x["last"])).cast("long").alias("last_word"),
        joined(F.col("__base_labels")).alias("base_labels"), joined(F.concat("__base_labels", own)).alias("labels"),
        F.least(F.lit(1.0), F.coalesce("__kept.words", F.lit(0)) / F.greatest("n_words", F.lit(1))).alias("score"))
