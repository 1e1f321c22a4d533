"""Detect licence notices by ordered signature rules.

A rule is a regular expression over the text's words (lower-cased, single
spaces between; a "+" stays with the number before it) with a label and a
priority. Rules are gated by keywords, alone or joined to a version ("gplv2"),
so a text without any keyword is only counted. Where detections overlap, one that lies
within another of at least its priority is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from telemetra.llm.text import ALNUM, Words, chunks

FOUND = "n_words bigint, notices array<struct<label: string, start: bigint, end: bigint, priority: int>>, phrases array<struct<label: string, start: bigint>>"

#: Phrases that are reported wherever their words stand, whatever the rules decide.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword, names in a text, versions, name in file tags. A version is written "2 0" as a word pattern.
FAMILIES = (
    ("gpl", "gnu|gpl", "gnu general public licen[cs]e|gnu gpl|gpl", ("1.0", "2.0", "3.0"), "gpl"),
    ("lgpl", "lesser|library|lgpl", "(?:gnu )?(?:library or )?(?:lesser|library) general public licen[cs]e|gnu lgpl|lgpl", ("2.0", "2.1", "3.0"), "lgpl"),
    ("agpl", "affero|agpl", "(?:gnu )?affero general public licen[cs]e|gnu agpl|agpl", ("1.0", "3.0"), "agpl"),
    ("gfdl", "documentation|gfdl", "gnu free documentation licen[cs]e|gfdl", ("1.1", "1.2", "1.3"), "gfdl"),
    ("apache", "apache", "apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0"), "apache"),
    ("mpl", "mozilla|mpl", "mozilla public licen[cs]e|mpl", ("1.0", "1.1", "2.0"), "mpl"),
    ("epl", "eclipse|epl", "eclipse public licen[cs]e|epl", ("1.0", "2.0"), "epl"),
    ("cddl", "cddl|distribution", "common development and distribution licen[cs]e|cddl", ("1.0", "1.1"), "cddl"),
    ("eupl", "european|eupl", "european union public licen[cs]e|eupl", ("1.0", "1.1", "1.2"), "eupl"),
    ("osl", "open|osl", "open software licen[cs]e|osl", ("1.0", "2.0", "2.1", "3.0"), "osl"),
    ("afl", "academic|afl", "academic free licen[cs]e|afl", ("1.1", "1.2", "2.0", "2.1", "3.0"), "afl"),
    ("artistic", "artistic", "artistic licen[cs]e", ("1.0", "2.0"), "artistic"),
    ("ofl", "font|ofl", "sil open font licen[cs]e|ofl", ("1.0", "1.1"), "ofl"),
    ("bsl", "boost", "boost software licen[cs]e", ("1.0",), "bsl"),
    ("ecl", "educational", "educational community licen[cs]e", ("1.0", "2.0"), "ecl"),
    ("cpl", "common|cpl", "common public licen[cs]e|cpl", ("1.0",), "cpl"),
    ("upl", "universal|upl", "universal permissive licen[cs]e|upl", ("1.0",), "upl"),
    ("cecill", "cecill", "cecill(?:(?: free software)? licen[cs]e(?: agreement)?)?", ("1.0", "1.1", "2.0", "2.1"), "cecill"),
    ("odbl", "odbl|database", "open (?:data commons )?database licen[cs]e|odbl", ("1.0",), "odbl"),
    ("python", "python|psf", "python software foundation licen[cs]e|psf licen[cs]e", ("2.0",), "psf"),
)
CC_TERMS = {"": "by", "-sa": "by sa", "-nc": "by nc", "-nd": "by nd", "-nc-sa": "by nc sa", "-nc-nd": "by nc nd"}
CC_LONG = {"sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Label, keyword, pattern, priority of notices that have no versions.
NOTICES = (
    ("mit", "mit|granted", "mit(?: x11)? licen[cs]ed?|(?:licen[cs]ed|released|distributed) under (?:the )?(?:terms of the )?mit|permission is hereby granted free of charge to any person obtaining a copy", 60),
    ("isc", "isc|granted", "isc licen[cs]e|permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted", 60),
    ("bsd", "bsd|redistribution", "bsd licen[cs]e|bsd style|redistribution and use in source and binary forms with or without modification are permitted", 50),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?|bsd (?:2|two) clause|(?:licen[cs]e )?bsd2|licen[cs]e bsd 2", 60),
    ("bsd-3-clause", "bsd|neither|endorse", "(?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?|bsd (?:3|three) clause|(?:licen[cs]e )?bsd3|licen[cs]e bsd 3|neither the names? of (?:(?!neither )[^ ]+ )+?may be used to endorse or promote products"
     "|the names? of (?:(?!names? of )[^ ]+ )+?may not be used to endorse or promote products", 60),
    ("bsd-4-clause", "bsd|advertising", "(?:original|4 clause|four clause) bsd(?: licen[cs]e)?|bsd (?:4|four) clause|all advertising materials mentioning features or use of this software", 60),
    ("zlib", "zlib|warranty", "zlib licen[cs]e|this software is provided as is without any express or implied warranty in no event will the authors", 60),
    ("unlicense", "unlicense|unencumbered", "the unlicense|this is free and unencumbered software released into the public domain", 60),
    ("wtfpl", "wtfpl|fuck", "wtfpl|do what the fuck you want to public licen[cs]e", 60),
    ("cc0", "cc0|zero", "cc0(?: 1 0)?(?: universal)?|creative commons zero", 60),
    ("ms-pl", "microsoft|ms", "microsoft public licen[cs]e|ms pl", 60),
    ("ms-rl", "microsoft|ms", "microsoft reciprocal licen[cs]e|ms rl", 60),
    ("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 40),
    ("creative-commons", "commons", "creative commons(?: licen[cs]e)?", 20),
    ("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", 10),
    ("proprietary", "proprietary|confidential", "proprietary and confidential|licen[cs]e proprietary|unauthori[sz]ed copying of this (?:file|software)", 40),
    ("unknown-license", "licensed|license", "(?:is|are) licensed under|see (?:the )?licen[cs]e(?: file)? for", 5),
)

#: What may stand between a licence's name and its version, and what lets a reader choose later versions.
PUBLISHED = "(?: as published by (?:the )?[^ ]+(?: [^ ]+)? foundation(?: inc)?)?(?: either)?"
LATER = r"(?: of the licen[cs]e)?(?:\+| (?:or|and) (?:at your option )?(?:any )?(?:later|newer|greater|higher|above)(?: versions?)?)"
#: What stands before an identifier that declares a licence: the field of package metadata or a file tag, or an alternative and "or".
ALTERNATIVES = ("apache 2 0 ", *(f"{end} {word} " for end in (" 0", " 1", "clause", "only", "later", "note", "exception") for word in ("or", "and")))
DECLARED = rf"(?:(?:spdx )?licen[cs]es?(?: (?:identifier|expression|type|name|text|id))? |{'|'.join(f'(?<={end})' for end in ALTERNATIVES)})"


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    priority: int


def _version(version: str) -> str:
    """Pattern of a version as words; ".0" may be left out, but "2" is not the start of "2 1"."""
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9](?![0-9])))" if minor == "0" else f"{major} {minor}"


def _versioned(names: str, tag: str, version: str) -> tuple[str, str]:
    """Patterns of a licence's name with a version, and with that version or later."""
    number, full = _version(version), version.replace(".", " ")
    mark = "(?:version |ver |v ?)"
    after = rf"(?:{names})(?: {tag})?{PUBLISHED} ?{mark}?{number}"
    before = rf"{mark}{number}"
    named = rf"(?: of)?(?: the)? (?:{names})"
    # A tag such as "apache" also names other things: it needs the whole version or the word licence beside it.
    short = rf"{tag} {full}(?! [0-9])"
    beside = rf"{tag} ?{mark}?{number} licen[cs]e|licen[cs]e[ds]?(?: under)?(?: the)? {tag} ?{mark}?{number}"
    return f"{after}|{before}{named}|{short}|{beside}", f"(?:{after}|{tag} {full}|{beside}){LATER}|{before}{LATER}{named}|{before}{named}{LATER}"


def rules() -> list[Rule]:
    """All rules, the highest priority first, and of equal ones the longest label."""
    found = []

    def add(label: str, keywords: str, pattern: str, priority: int) -> None:
        found.append(Rule(label, tuple(keywords.split("|")), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ +])"), priority))

    for label, keywords, names, versions, tag in FAMILIES:
        add(label, keywords, names, 30)
        for version in versions:
            number = _version(version)
            exact, later = _versioned(names, tag, version)
            add(f"{label}-{version}", f"{keywords}|{tag}", exact, 70)
            add(f"{label}-{version}", "spdx", rf"spdx licen[cs]e identifier {tag} {number}(?: only)?", 90)
            add(f"{label}-{version}-or-later", f"{keywords}|{tag}", later, 80)
            add(f"{label}-{version}-or-later", "spdx", rf"spdx licen[cs]e identifier {tag} {number}(?:\+| or later)", 95)
    for suffix, short in CC_TERMS.items():
        long = " ".join(["attribution", *(CC_LONG[term] for term in short.split()[1:])])
        add(f"cc-by{suffix}", "cc|commons", rf"cc {short}|creative commons {long}", 40 + len(short))
        for version in CC_VERSIONS:
            number = _version(version)
            add(f"cc-by{suffix}-{version}", "cc|commons", rf"cc {short} {number}|creative commons {long} {number}(?: international| unported| generic)?", 70 + len(short))
            add(f"cc-by{suffix}-{version}", "creativecommons", rf"creativecommons org licenses {short} {version.replace('.', ' ')}", 90)
    for label, keywords, pattern, priority in NOTICES:
        add(label, keywords, pattern, priority)
        if priority >= 50:
            add(label, keywords, DECLARED + label.replace("-", " ?"), 90)
    return sorted(found, key=lambda r: (-r.priority, -len(r.label)))


RULES = rules()
KEYWORDS = sorted({k for rule in RULES for k in rule.keywords} | {phrase.split()[0] for phrase in PHRASES}, key=lambda k: (-len(k), k))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+(?:(?<=[0-9])\+)?")
_GATE = re.compile(rf"(?<![^\x00-\x2F\x3A-\x60\x7B-\x7F])({'|'.join(map(re.escape, KEYWORDS))})(?:v?[0-9]+)?(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])")
#: ">= 2" says the same as "2+", but ">= 10k" is no version.
_LEAST = re.compile(r">=[ \t]*([0-9]++(?:\.[0-9]++)*+)(?![^\x00-\x2F\x3A-\x60\x7B-\x7F])")


class Notice(NamedTuple):
    label: str
    start: int
    end: int
    priority: int


def notices_in(lowered: str) -> tuple[list[Notice], list[tuple[str, int]]]:
    """Notices (word ranges) and places of the fixed phrases in a text whose A-Z are lower-cased."""
    present = set(_GATE.findall(lowered))
    if not present:
        return [], []
    words = _WORD.findall(_LEAST.sub(r">=\1+", lowered))
    text = " ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]

    def word(offset: int) -> int:
        return bisect_right(starts, offset) - 1

    phrases = [(label, word(m.start())) for phrase, label in PHRASES.items() if phrase.split()[0] in present for m in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])", text)]
    kept: list[Notice] = []
    # Kept ranges that lie within no other, in order: their starts and ends both grow.
    starts_kept: list[int] = []
    ends_kept: list[int] = []
    for rule in RULES:
        if not present.isdisjoint(rule.keywords):
            for m in rule.pattern.finditer(text):
                start, end = word(m.start()), word(m.end() - 1) + 1
                before = bisect_right(starts_kept, start)
                if before and ends_kept[before - 1] >= end:
                    continue
                kept.append(Notice(rule.label, start, end, rule.priority))
                within = slice(bisect_left(starts_kept, start), bisect_right(ends_kept, end))
                starts_kept[within], ends_kept[within] = [start], [end]
    return sorted(kept, key=lambda n: (n.start, n.end)), sorted(phrases, key=lambda p: (p[1], p[0]))


def find_licenses(text: str | Column) -> Column:
    """Column with the number of words, the notices and the fixed phrases of a text; null and empty texts have none."""

    @arrow_udf(FOUND)
    def compute(column: pa.Array) -> pa.Array:
        counts, notices, phrases = [np.zeros(0, np.int64)], [], []
        for texts in chunks(column):
            words = Words(texts, ALNUM)
            counts.append(np.diff(words.first))
            data = words.data.tobytes()
            for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                found, places = notices_in(data[start:end].decode())
                notices.append([n._asdict() for n in found])
                phrases.append([{"label": label, "start": at} for label, at in places])
        notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("priority", pa.int32())])
        phrase = pa.struct([("label", pa.string()), ("start", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(notices, pa.list_(notice)), pa.array(phrases, pa.list_(phrase))], ["n_words", "notices", "phrases"])

    return compute(text)
