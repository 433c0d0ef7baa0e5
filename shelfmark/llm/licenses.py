"""License detection in texts by ordered signature rules, in Spark SQL alone.

Texts are reduced to words.  A keyword test passes only texts that could match
a rule; on those, each rule whose own keyword occurs is matched, and every match
becomes an interval of words.  Intervals inside another one are dropped (an
exact title inside a longer one says nothing new); of equal intervals the rule
that stands first wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.corpus import read_table

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_VERSION = "(?: ?version| ?ver| ?v)?"
_GRANTED = "(?:licen[sc]ed|released|distributed|available|published|provided|covered|redistributed|shared|issued) "
_SAYS = _GRANTED + "under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
_TAG = "spdx license identifier "
_SUFFIX = "(?: only| or later| or any later version)?"
#: Short names that mean a license wherever they stand with a version.
_CLEAR = {"agpl", "lgpl", "gpl", "gfdl", "mpl", "cddl", "eupl", "cecill"}


def _numbered(label: str, keyword: str, name: str, short: str, versions: str) -> list[tuple[str, str, str, str]]:
    """One license for each version: by its long name, and by its short one (joined or not)."""
    found = []
    for version in versions.split():
        major, _, minor = version.partition(".")
        digits = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}" if minor else major
        if name:
            found.append((f"{label}-{version}", keyword, f"{name}(?:{_VERSION} ?{digits})", ""))
        if short:
            pattern = f"{short}{_VERSION} ?{digits}{_SUFFIX}"
            found.append((f"{label}-{version}", short, pattern if short in _CLEAR else "", pattern))
    return found


#: Licenses as (label, keyword, title pattern, identifier pattern).  Patterns are
#: over lower-case words with one space between them; the keyword starts a word in
#: every text that the title or the identifier can match.
LICENSES = [
    *_numbered("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", "agpl", "1.0 3.0"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ""),
    ("agpl", "agpl", "agpl", ""),
    *_numbered("lgpl", "lesser general", "(?:gnu )?lesser general public licen[sc]e", "lgpl", "2.1 3.0"),
    *_numbered("lgpl", "library general", "(?:gnu )?library general public licen[sc]e", "lgpl", "2.0"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public licen[sc]e", ""),
    ("lgpl", "library general", "(?:gnu )?library general public licen[sc]e", ""),
    ("lgpl", "lgpl", "lgpl", ""),
    *_numbered("gpl", "general public", "(?:gnu )?general public licen[sc]e", "gpl", "1.0 2.0 3.0"),
    *_numbered("gpl", "gnu", "gnu gpl", "", "1.0 2.0 3.0"),
    ("gpl", "gnu", "gnu (?:gpl|general public licen[sc]e)", ""),
    ("gpl", "gpl", "gpl", ""),
    *_numbered("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", "gfdl", "1.1 1.2 1.3"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation licen[sc]e", ""),
    ("gfdl", "gfdl", "", "gfdl"),
    *_numbered("apache", "apache", "apache (?:software )?licen[sc]e", "apache", "1.0 1.1 2.0"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", "bsd"),
    ("bsd-1-clause", "bsd", "(?:bsd 1 clause|1 clause bsd)(?: licen[sc]e)?", "bsd 1 clause"),
    ("bsd-2-clause", "2 clause", "2 clause bsd(?: licen[sc]e)?", ""),
    ("bsd-2-clause", "simplified bsd", "simplified bsd(?: licen[sc]e)?", ""),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e", ""),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[sc]e)?", "bsd 2 clause"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause plus patent(?: licen[sc]e)?", "bsd 2 clause patent"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?", "bsd 3 clause"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear(?: licen[sc]e)?", "bsd 3 clause clear"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?", ""),
    ("0bsd", "0bsd", "", "0bsd"),
    ("mit", "expat", "expat licen[sc]e", ""),
    ("mit-0", "mit no", "mit no attribution(?: licen[sc]e)?", ""),
    ("mit-0", "mit 0", "", "mit 0"),
    ("x11", "x11", "x11 licen[sc]e", "x11"),
    ("isc", "isc", "isc licen[sc]e", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "zlib"),
    ("libpng", "libpng", "libpng licen[sc]e", "libpng(?: 2 0)?"),
    ("bsl-1.0", "boost", "boost software licen[sc]e(?: version)?(?: 1 0)?", ""),
    ("bsl-1.0", "bsl", "", "bsl 1 0"),
    ("busl-1.1", "business source", "business source licen[sc]e(?: version)?(?: 1 1)?", ""),
    ("busl-1.1", "busl", "", "busl 1 1"),
    *_numbered("mpl", "mozilla", "mozilla public licen[sc]e", "mpl", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ""),
    *_numbered("epl", "eclipse", "eclipse public licen[sc]e", "epl", "1.0 2.0"),
    ("epl", "eclipse", "eclipse public licen[sc]e", ""),
    *_numbered("cddl", "common development", "common development and distribution licen[sc]e", "cddl", "1.0 1.1"),
    ("cddl", "common development", "common development and distribution licen[sc]e", ""),
    ("cpl-1.0", "common public", "common public licen[sc]e(?: version)?(?: 1 0)?", ""),
    ("cpl-1.0", "cpl", "", "cpl 1 0"),
    ("ipl-1.0", "ibm public", "ibm public licen[sc]e(?: version)?(?: 1 0)?", ""),
    *_numbered("eupl", "european union", "european union public licen[sc]e", "eupl", "1.0 1.1 1.2"),
    ("eupl", "european union", "european union public licen[sc]e", ""),
    *_numbered("osl", "open software", "open software licen[sc]e", "osl", "1.0 2.0 2.1 3.0"),
    *_numbered("afl", "academic free", "academic free licen[sc]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    *_numbered("artistic", "artistic", "artistic licen[sc]e", "artistic", "1.0 2.0"),
    ("artistic", "artistic", "artistic licen[sc]e", ""),
    *_numbered("cecill", "cecill", "", "cecill", "1.0 1.1 2.0 2.1"),
    ("cecill-b", "cecill b", "", "cecill b"),
    ("cecill-c", "cecill c", "", "cecill c"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("wtfpl", "do what the", "do what the f[a-z]* you want to public licen[sc]e", ""),
    ("ofl-1.1", "open font", "open font licen[sc]e(?: version)?(?: 1 1)?", ""),
    ("ofl-1.1", "sil open", "sil open font licen[sc]e(?: version)?(?: 1 1)?", ""),
    ("ofl-1.1", "ofl", "", "ofl 1 1"),
    ("odbl-1.0", "open database", "open database licen[sc]e", ""),
    ("odbl-1.0", "open data commons", "open data commons (?:open )?database licen[sc]e", ""),
    ("odbl-1.0", "odbl", "odbl", "odbl 1 0"),
    ("odc-by-1.0", "open data commons", "open data commons attribution licen[sc]e", ""),
    ("odc-by-1.0", "odc by", "", "odc by 1 0"),
    ("pddl-1.0", "public domain dedication", "public domain dedication and licen[sc]e", ""),
    ("pddl-1.0", "pddl", "", "pddl 1 0"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql"),
    ("python-2.0", "python", "python (?:software foundation )?licen[sc]e(?: version)?(?: 2)?", "python 2 0"),
    ("python-2.0", "psf", "psf licen[sc]e", "psf 2 0"),
    ("php-3.01", "php", "php licen[sc]e(?: version)?(?: 3 01)?", "php 3 01"),
    ("ruby", "ruby", "ruby licen[sc]e", "ruby"),
    ("vim", "vim", "vim licen[sc]e", "vim"),
    ("curl", "curl", "curl licen[sc]e", "curl"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl"),
    ("ncsa", "ncsa", "ncsa (?:open source )?licen[sc]e", "ncsa"),
    ("ncsa", "university of illinois", "university of illinois ncsa open source licen[sc]e", ""),
    ("upl-1.0", "universal permissive", "universal permissive licen[sc]e(?: version)?(?: 1 0)?", ""),
    ("upl-1.0", "upl", "", "upl 1 0"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ""),
    ("ms-pl", "ms pl", "ms pl", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", ""),
    ("ms-rl", "ms rl", "ms rl", "ms rl"),
    ("mulan-psl-2.0", "mulan", "mulan (?:permissive software licen[sc]e|psl)(?: v2| version 2)?", ""),
    ("mulan-psl-2.0", "mulanpsl", "", "mulanpsl 2 0"),
    ("sspl-1.0", "server side public", "server side public licen[sc]e(?: version)?(?: 1)?", ""),
    ("sspl-1.0", "sspl", "", "sspl 1 0"),
    ("elastic-2.0", "elastic", "elastic licen[sc]e(?: version)?(?: 2 0)?", "elastic 2 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc0-1.0", "creative commons", "creative commons (?:zero|cc0)(?: 1 0)?(?: universal)?", ""),
    ("public-domain", "dedicated to the public", "dedicated to the public domain", ""),
    ("public-domain", "released into the public", "released into the public domain", ""),
    ("public-domain", "placed in the public", "placed in the public domain", ""),
    ("all-rights-reserved", "all rights", "all rights reserved", ""),
]

#: Sentences of license bodies and notices, which tell a license without its title.
BODIES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache-2.0", "www apache org licenses license 2 0"),
    ("gpl", "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "this font software is licensed under the sil open font license version 1 1"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
]

#: Creative Commons terms: the words of the short name and of the long one.
_CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}

_FIELDS = "array<struct<keyword:string,rules:array<struct<rank:int,label:string,pattern:string,trust:double>>>>"


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """All rules in order of priority: rank, label, keyword, pattern, trust.

    Each license gives up to five: its tag, grants naming its title or its
    identifier, its title, and its identifier next to the word license.  A body
    sentence is a rule of its own, with its first words as keyword.
    """
    found = []
    entries = list(LICENSES)
    for short, title in _CC_TERMS.items():
        words = short.replace("-", " ")
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            label = f"cc-{short}-{version.replace(' ', '.')}"
            entries.append((label, "cc by", f"cc {words} {version}", f"cc {words} {version}"))
            entries.append((label, "creative commons",
                            f"creative commons {title}(?: license)? {version}(?: international| unported| generic)?", ""))
        entries.append((f"cc-{short}", "cc by", f"cc {words}", ""))
        entries.append((f"cc-{short}", "creative commons", f"creative commons {title}", ""))
    entries += [(label, phrase, phrase, "") for phrase, label in BASE_PHRASES.items()]
    # The word alone is frequent in German, so it makes no keyword.
    found.append((0, "mit", "spdx", _TAG + "mit", 1.0))
    for grant in ("under mit", "under the mit", "under an mit"):
        found.append((1, "mit", grant, _GRANTED + grant, 0.95))
    for label, sentence in BODIES:
        found.append((1, label, " ".join(sentence.split()[:5]), sentence, 0.95))
    for label, keyword, title, identifier in entries:
        if identifier:
            found.append((0, label, "spdx", _TAG + identifier, 1.0))
            found.append((1, label, keyword, _SAYS + identifier, 0.95))
            found.append((3, label, keyword, f"{identifier} licen[sc]e", 0.8))
        if title:
            found.append((1, label, keyword, _SAYS + title, 0.95))
            found.append((2, label, keyword, title, 0.85 if "licen" in title else 0.6))
    found.sort(key=lambda rule: rule[0])
    return [(rank, *rule[1:]) for rank, rule in enumerate(found)]


def _rules_by_keyword() -> Column:
    """The rules as one constant, so that a text is searched once per keyword."""
    groups: dict[str, list[Column]] = {}
    for rank, label, keyword, pattern, trust in signature_rules():
        groups.setdefault(f" {keyword}", []).append(
            F.struct(F.lit(rank), F.lit(label), F.lit(f" {pattern}(?= )"), F.lit(trust)))
    return F.array(*(F.struct(F.lit(k), F.array(*rules)) for k, rules in groups.items())).cast(_FIELDS)


def _count_words(spaced: str) -> str:
    """SQL: words of a text in which one space stands before each word."""
    return f"octet_length({spaced}) - octet_length(replace({spaced}, ' ', ''))"


_MATCH = "struct<start:bigint,later:bigint,rank:int,label:string,trust:double>"

#: A rule's matches as intervals of words: the words before a match are those of
#: the pieces between matches and of the earlier matches.  Adding to a list copies it,
#: so matches are gathered in lists of up to 200, and only those lists in a long one.
_MATCHES = f"""
flatten(transform(flatten(transform(filter(rules, g -> contains(words, g.keyword)), g -> g.rules)), r -> aggregate(
  zip_with(split(words, r.pattern), regexp_extract_all(words, r.pattern, 0), (p, h) -> struct(p as piece, h as hit)),
  struct(0L as at, cast(array() as array<{_MATCH}>) as found, cast(array() as array<array<{_MATCH}>>) as full),
  (a, x) -> struct(
    a.at + {_count_words('x.piece')} + coalesce({_count_words('x.hit')}, 0) as at,
    if(x.hit is null, a.found, array_append(if(size(a.found) < 200, a.found, array()), struct(
      a.at + {_count_words('x.piece')} as start,
      -(a.at + {_count_words('x.piece')} + {_count_words('x.hit')}) as later,
      r.rank as rank, r.label as label, r.trust as trust))) as found,
    if(x.hit is null or size(a.found) < 200, a.full, array_append(a.full, a.found)) as full),
  a -> flatten(array_append(a.full, a.found)))))
"""

#: Intervals in order of start, longest first, then rank: one that does not reach
#: past all before it lies inside one of them.
_OUTERMOST = """
aggregate(array_sort(matches), struct(-1L as reach, cast(array() as array<string>) as labels, 0D as trust),
  (a, m) -> if(-m.later <= a.reach, a,
               struct(-m.later as reach, array_union(a.labels, array(m.label)) as labels,
                      greatest(a.trust, m.trust) as trust)))
"""


def detect_licenses(docs: DataFrame) -> DataFrame:
    """Find license names, tags and grants in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    ASCII letters, digits and non-ASCII characters, in lower case.  Returns one
    row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of the base
    phrases), ``first_word`` and ``last_word`` (their smallest and largest start,
    null without one), ``base_labels`` and ``labels`` (distinct, sorted, joined
    by commas; ``labels`` adds those of the rules) and ``score`` (trust in the
    surest detection, 0 without one).  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    cut = docs.select("doc_id", F.when(words == "", "").otherwise(F.concat(F.lit(" "), words)).alias("spaced"))
    keywords = sorted({rule[2] for rule in signature_rules()})
    likely = f"(?i) (?:{'|'.join(keywords)})(?=[ 0-9v]|$)"
    cut = cut.select("doc_id", F.expr(_count_words("spaced")).cast("long").alias("n_words"),
                     F.when(F.col("spaced").rlike(likely), F.concat(
                         F.translate("spaced", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                         F.lit(" "))).alias("words"))
    starts = []
    for phrase in BASE_PHRASES:
        pieces = f"split(words, ' {phrase}(?= )')"
        size = len(phrase.split())
        starts.append(F.expr(f"""if(words is null or size({pieces}) < 2, null, struct(
            size({pieces}) - 1L as n,
            cast({_count_words(f'{pieces}[0]')} as long) as first,
            cast(n_words - {size} - ({_count_words(f'element_at({pieces}, -1)')} - 1) as long) as last,
            '{BASE_PHRASES[phrase]}' as label))"""))
    found = (cut.withColumn("base", F.array_compact(F.array(*starts)))
             .withColumn("rules", F.when(F.col("words").isNotNull(), _rules_by_keyword()))
             .withColumn("matches", F.when(F.col("words").isNotNull(), F.expr(_MATCHES)))
             .withColumn("outer", F.expr(_OUTERMOST)))
    base_labels = F.array_sort(F.transform("base", lambda b: b["label"]))
    return found.select(
        "doc_id", "n_words",
        F.expr("aggregate(base, 0L, (n, b) -> n + b.n)").alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).alias("first_word"),
        F.array_max(F.transform("base", lambda b: b["last"])).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("outer.labels", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.coalesce("outer.trust", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License detections in the whole ``documents`` table."""
    return detect_licenses(read_table(spark, folder, "documents"))
