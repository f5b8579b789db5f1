"""License scans: ordered signature rules over the words of a text.

Every rule is a regular expression over the text's words, joined by single spaces. Before any of
them runs, a rule's keywords must occur in the text, and texts without any keyword never leave the
JVM. Where detections overlap, rules with a higher priority win: a detection that lies within a
better one is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from railpulse.llm.rows import per_value
from railpulse.sources.readers import read_table, table_path


@dataclass(frozen=True)
class Rule:
    """``label`` is reported where ``pattern`` matches; ``always``: even within a better detection."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    trust: float
    always: bool = False


PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# What GNU notices put between the name of a license and its version.
GNU = r"(?: as published by the free software foundation)?(?: either)?(?: version| v)?"
# Names of licenses as they are written in notices, in lower case and without punctuation. Names that are also
# ordinary words or products end in ~: outside license identifiers they count only with "license" right behind them.
NAMES = {
    "mit": r"mit|expat", "apache-2": r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?|asl ?2(?: 0)?",
    "apache-1.1": r"apache(?: software)?(?: license)?(?: version| v)? ?1 1", "apache": r"apache(?: software)?",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)",
    "bsd-4-clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd": r"bsd(?: style)?", "isc": r"isc",
    "gpl-2": r"(?:gnu )?(?:general public license|gpl)" + GNU + r" ?2(?: 0)?|gplv2",
    "gpl-3": r"(?:gnu )?(?:general public license|gpl)" + GNU + r" ?3(?: 0)?|gplv3",
    "gpl": r"(?:gnu )?(?:general public license|gpl)",
    "lgpl-2.1": r"(?:gnu )?(?:lesser general public license|lgpl)" + GNU + r" ?2 1|lgplv2 1",
    "lgpl-3": r"(?:gnu )?(?:lesser general public license|lgpl)" + GNU + r" ?3(?: 0)?|lgplv3",
    "lgpl": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "agpl-3": r"(?:gnu )?(?:affero general public license|agpl)" + GNU + r" ?3(?: 0)?|agplv3",
    "agpl": r"(?:gnu )?(?:affero general public license|agpl)",
    "gfdl": r"(?:gnu )?(?:free documentation license|gfdl|fdl)(?:(?: version| v)? ?1 [123])?",
    "mpl-1.1": r"(?:mozilla public license|mpl)(?: version| v)? ?1 1",
    "mpl-2": r"(?:mozilla public license|mpl)(?: version| v)? ?2(?: 0)?", "mpl": r"mozilla public license|mpl",
    "epl-1": r"(?:eclipse public license|epl)(?: version| v)? ?1(?: 0)?",
    "epl-2": r"(?:eclipse public license|epl)(?: version| v)? ?2(?: 0)?", "epl": r"eclipse public license|epl",
    "edl-1": r"eclipse distribution license(?: version| v)?(?: ?1 0)?",
    "cddl-1": r"(?:common development and distribution license|cddl)(?:(?: version| v)? ?1 [01])?",
    "cpl-1": r"common public license(?:(?: version| v)? ?1 0)?", "ipl-1": r"ibm public license(?:(?: version| v)? ?1 0)?",
    "eupl-1.2": r"(?:european union public licen[cs]e|eupl)(?:(?: version| v)? ?1 [012])?",
    "artistic-1": r"artistic(?: license)?(?: version| v)? ?1(?: 0)?",
    "artistic-2": r"artistic(?: license)?(?: version| v)? ?2(?: 0)?", "artistic": r"artistic~",
    "bsl-1": r"boost software license(?:(?: version| v)? ?1 0)?|boost~", "zlib": r"zlib(?: libpng)?", "libpng": r"libpng",
    "unlicense": r"unlicense", "wtfpl": r"wtfpl|do what the fuck you want to public license", "beerware": r"beer ?ware",
    "python-2": r"(?:python software foundation|psf|python) license(?:(?: version| v)? ?2(?: 0)?)?|(?:psf|python)(?: 2(?: 0)?)?~",
    "ruby": r"ruby~",
    "php-3": r"php license(?:(?: version| v)? ?3 0?1?)?|php(?: 3 0?1?)?~", "perl": r"perl(?: 5)?~|same terms as perl",
    "openssl": r"openssl(?: ssleay)?~", "postgresql": r"postgresql~", "ncsa": r"(?:university of illinois )?ncsa",
    "ofl-1.1": r"(?:sil )?(?:open font license|ofl)(?:(?: version| v)? ?1 1)?", "w3c": r"w3c(?: software notice)?~",
    "x11": r"x11~|x consortium", "icu": r"(?:icu|unicode)~", "json": r"json~", "vim": r"vim~", "curl": r"curl~",
    "tcl": r"tcl(?: tk)?~",
    "ms-pl": r"microsoft public license|ms pl", "ms-rl": r"microsoft reciprocal license|ms rl",
    "osl-3": r"open software license(?:(?: version| v)? ?3 0)?|osl(?: 3 0)?", "afl-3": r"academic free license(?:(?: version| v)? ?3 0)?",
    "odbl": r"open database license|odbl", "odc-by": r"open data commons attribution license|odc by",
    "pddl": r"public domain dedication and license|pddl", "ecl-2": r"educational community license(?:(?: version| v)? ?2 0)?",
    "upl-1": r"universal permissive license(?:(?: version| v)? ?1 0)?", "bsl-1.1": r"business source license(?:(?: version| v)? ?1 1)?",
    "sspl-1": r"server side public license|sspl", "elastic-2": r"elastic license(?:(?: version| v)? ?2 0)?|elastic~",
    "blueoak-1": r"blue oak model license(?:(?: version| v)? ?1 0 0)?", "mulan-2": r"mulan(?: psl| permissive software license)?(?: ?v?2)?",
    "cc0": r"cc0(?: ?1 0)?|cc zero|creative commons zero",
    "cc-by": r"(?:cc by|creative commons attribution)(?: [1234] [05])?",
    "cc-by-sa": r"(?:cc by sa|creative commons attribution share ?alike)(?: [1234] [05])?",
    "cc-by-nd": r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1234] [05])?",
    "cc-by-nc": r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1234] [05])?",
    "cc-by-nc-sa": r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1234] [05])?",
    "cc-by-nc-nd": r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1234] [05])?",
}
# How a name appears in a notice: the sentence around it, keywords, priority and trust.
FORMS = (
    (r"spdx license identifier (?:{name})", ("spdx",), 40, 1.0),
    (r"(?:licen[cs]ed|released|distributed|available|published|covered|provided|redistributed?) (?:\w+ ){{0,3}}?under "
     r"(?:the |an? )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?", (" licensed ", " licenced ", " released ", " distributed ", " available ", " published ", " covered ", " provided ",
      " redistribute"), 30, 0.9),
    (r"(?:(?:under|subject to) (?:the )?(?:terms|conditions|provisions)(?: and conditions)? of|modify (?:it|them) under|"
     r"subject to(?: version [0-9 ]+ of)?) (?:either )?(?:the )?(?:{name})(?: licen[cs]e)?",
     (" terms ", " conditions of ", " provisions of ", " modify it under ", " modify them under ", " subject to "), 28, 0.9),
    (r"copy of (?:the )?(?:{name})(?: licen[cs]e)? along with", (" along with ",), 27, 0.9),
    (r"(?:this (?:work|software|file|text|document|program|library) is (?:\w+ ){{0,4}}?)(?:{name})(?: licen[cs]e)",
     (" license ", " licence "), 25, 0.8),
    (r"(?:{name}) licen[cs]ed?", (" license ", " licence ", " licensed ", " licenced "), 20, 0.6),
    (r"licen[cs]e(?:d(?: as)?)? (?:{name})", (" license ", " licence ", " licensed ", " licenced "), 18, 0.6),
)
# Short names with a version, which mean the license wherever they stand.
MENTIONS = {
    "gpl-2": r"gplv2|gpl v?2(?: 0)?", "gpl-3": r"gplv3|gpl v?3(?: 0)?", "lgpl-2.1": r"lgplv2 1|lgpl v?2 1",
    "lgpl-3": r"lgplv3|lgpl v?3(?: 0)?", "agpl-3": r"agplv3|agpl v?3(?: 0)?",
}
# Wordings that grant or keep rights without naming a license.
WORDINGS = {
    "public-domain": r"(?:dedicated to|released into|placed in|in) the public domain",
    "all-rights-reserved": r"all rights reserved", "cc-by": r"creativecommons org licenses by(?! \w\w\b)",
    "cc-by-sa": r"creativecommons org licenses by sa", "cc-by-nc": r"creativecommons org licenses by nc(?! \w\w\b)",
    "cc0": r"creativecommons org publicdomain zero|waived all copyright and related or neighboring rights", "apache-2": r"apache org licenses license 2 0",
    "mit": r"permission is hereby granted free of charge to any person obtaining a copy",
    "bsd": r"redistribution and use in source and binary forms with or without modification are permitted",
    "isc": r"permission to use copy modify and or distribute this software for any purpose with or without fee",
    "zlib": r"provided as is without any express or implied warranty in no event will the authors be held liable",
    "gpl": r"gnu org licenses gpl", "unlicense": r"this is free and unencumbered software",
}


def signature_rules() -> list[Rule]:
    """All rules, best first: the fixed phrases, then each form of notice with each name, wordings and mentions."""
    rules = [Rule(label, phrase, (phrase,), 50, 0.9, always=True) for phrase, label in PHRASES.items()]
    for form, keywords, priority, trust in FORMS:
        beside = "" if "identifier" in form else "(?= licen[cs]e)"
        rules += [Rule(label, form.format(name=name.replace("~", beside)), keywords, priority, trust)
                  for label, name in NAMES.items()]
    rules += [Rule(label, name, (" " + label.split("-")[0],), 10, 0.5)
              for label, name in MENTIONS.items()]
    rules += [Rule(label, wording, ("public domain",) if "public domain" in wording else
                   tuple(" ".join(w.split("(")[0].split(" ")[:3]) for w in wording.split("|")),
                   35, 0.8) for label, wording in WORDINGS.items()]
    return sorted(rules, key=lambda r: -r.priority)


def normal_words(text: Column) -> Column:
    """Words of a text in lower case, with a space before and after each; letters beyond ASCII are kept."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


DETECTIONS = ArrayType(StructType([
    StructField("label", StringType()), StructField("first_word", LongType()), StructField("end_word", LongType()),
    StructField("trust", DoubleType()), StructField("fixed", BooleanType())]))


def detector(rules: list[Rule]) -> Callable[[], Callable[[str | None], list[tuple]]]:
    """A function from normal words to detections: label, word range, trust, and whether a fixed phrase."""

    def build() -> Callable[[str | None], list[tuple]]:
        compiled = [(r, re.compile(f"(?<= )(?:{r.pattern})(?= )")) for r in rules]

        def detect(words: str | None) -> list[tuple]:
            if words is None:
                return []
            found = [(*m.span(), rule) for rule, pattern in compiled if any(k in words for k in rule.keywords)
                     for m in pattern.finditer(words)]
            kept: list[tuple[int, int, Rule]] = []
            for start, end, rule in sorted(found, key=lambda f: (-f[2].priority, f[0] - f[1])):
                if rule.always or not any(a <= start and end <= b for a, b, _ in kept):
                    kept.append((start, end, rule))
            kept.sort(key=lambda k: (k[0], k[1], k[2].label))
            spans, at, word = [], 0, -1
            for start, end, rule in kept:
                word += words.count(" ", at, start)
                at = start
                spans.append((rule.label, word, word + words.count(" ", start, end) + 1, rule.trust, rule.always))
            return spans

        return detect

    return build


def scan(documents: DataFrame, rules: list[Rule] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words`` and ``detections`` for every row, in order of their first word.

    Null and empty texts have no words and no detections. Detections of ``always`` rules all stay;
    the others stay unless they lie within one of higher priority, or a longer one of the same priority.
    """
    rules = rules or signature_rules()
    gate = "|".join(sorted({re.escape(k) for r in rules for k in r.keywords}))
    words = documents.select(key, normal_words(F.col(text)).alias("_words"))
    n_words = F.length("_words") - F.length(F.translate("_words", " ", "")) - 1
    found = per_value(F.when(F.col("_words").rlike(gate), F.col("_words")), DETECTIONS, detector(rules))
    return words.select(key, n_words.cast("long").alias("n_words"), found.alias("detections"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed license phrases and all detected licenses of every document."""
    found = scan(read_table(spark, table_path(folder, "documents")))
    fixed = F.filter("detections", lambda d: d["fixed"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"),
        F.array_min(F.transform(fixed, lambda d: d["first_word"])).alias("first_word"),
        F.array_max(F.transform(fixed, lambda d: d["first_word"])).alias("last_word"),
        labels(fixed).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["trust"])), F.lit(0.0)).alias("score"))
