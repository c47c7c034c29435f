r"""Licence notices in texts, found by ordered signature rules.

A signature names a licence and the way it is mentioned: by identifier, by a
sentence of its text, by name with the verb that grants it, by name alone, or by its address.  Rules
are tried in that order of priority.  A rule runs only on texts that hold its
keyword, the longest words that its pattern can't match without; that spares nearly all texts nearly all rules.  Where detections
overlap, one that lies within another is suppressed if the other has at least
its priority, so "GNU Lesser General Public License" does not also count as
the plain GPL.  Every identifier of an SPDX expression such as "Apache-2.0 OR MIT" counts.

Three phrases are counted besides, in every text and never suppressed:
``cc by``, ``general public license`` and ``all rights reserved``, wherever
their words follow one another.  Words here are runs of ASCII letters and
digits and of all other non-ASCII characters; case is ignored for A-Z.

The score is the best confidence among a text's detections, 0 without any.  A
null text counts as empty.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are always reported: words and label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

PHRASE_CONFIDENCE = 0.5

# Licences: label, name as a pattern over single-spaced words, address.
LICENCES = (
    ("mit", r"mit(?: expat)?", r"opensource org licenses mit"),
    ("apache-2.0", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", r"apache org licenses license 2 0"),
    ("apache-1.1", r"apache(?: software)?(?: license)?(?: version)? 1 1", r"apache org licenses license 1 1"),
    ("bsd-2-clause", r"simplified bsd", r"opensource org licenses bsd 2 clause"),
    ("bsd-2-clause", r"bsd 2 clause", r"opensource org licenses bsd 2 clause"),
    ("bsd-2-clause", r"2 clause bsd", r"opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", r"new bsd", r"opensource org licenses bsd 3 clause"),
    ("bsd-3-clause", r"modified bsd", r"opensource org licenses bsd 3 clause"),
    ("bsd-3-clause", r"bsd 3 clause", r"opensource org licenses bsd 3 clause"),
    ("bsd-3-clause", r"3 clause bsd", r"opensource org licenses bsd 3 clause"),
    ("bsd", r"bsd", r"opensource org licenses bsd license"),
    ("gpl-2.0", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?", r"gnu org licenses gpl 3 0"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public license", r"gnu org licenses lgpl"),
    ("agpl", r"(?:gnu )?affero general public license", r"gnu org licenses agpl"),
    ("gfdl", r"(?:gnu )?free documentation license", r"gnu org licenses fdl"),
    ("mpl-2.0", r"mozilla public license(?: version| v)? ?2(?: 0)?", r"mozilla org mpl 2 0"),
    ("mpl-1.1", r"mozilla public license(?: version| v)? ?1 1", r"mozilla org mpl 1 1"),
    ("epl", r"eclipse public license", r"eclipse org legal epl"),
    ("cddl", r"common development and distribution license", r"opensource org licenses cddl"),
    ("cpl", r"common public license", r"opensource org licenses cpl"),
    ("eupl", r"european union public licen[cs]e", r"joinup ec europa eu collection eupl"),
    ("isc", r"isc", r"opensource org licenses isc"),
    ("zlib", r"zlib(?: libpng)?", r"opensource org licenses zlib"),
    ("boost", r"boost software license", r"boost org license 1 0"),
    ("artistic", r"artistic license", r"opensource org licenses artistic"),
    ("python", r"python software foundation license", r"docs python org 3 license"),
    ("php", r"php license", r"php net license"),
    ("ruby", r"ruby license", r"ruby lang org en about license"),
    ("openssl", r"openssl license", r"openssl org source license"),
    ("unlicense", r"unlicense", r"unlicense org"),
    ("wtfpl", r"wtfpl", r"wtfpl net"),
    ("ofl", r"(?:sil )?open font license", r"scripts sil org ofl"),
    ("odbl", r"open database license", r"opendatacommons org licenses odbl"),
    ("odc-by", r"open data commons attribution(?: license)?", r"opendatacommons org licenses by"),
    ("pddl", r"public domain dedication and license", r"opendatacommons org licenses pddl"),
    ("cc0", r"cc0(?: 1 0)?", r"creativecommons org publicdomain zero"),
    ("cc-by-sa", r"cc by sa(?: [1234] [05])?", r"creativecommons org licenses by sa"),
    ("cc-by-nd", r"cc by nd(?: [1234] [05])?", r"creativecommons org licenses by nd"),
    ("cc-by-nc", r"cc by nc(?: [1234] [05])?", r"creativecommons org licenses by nc"),
    ("cc-by-nc-sa", r"cc by nc sa(?: [1234] [05])?", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", r"cc by nc nd(?: [1234] [05])?", r"creativecommons org licenses by nc nd"),
    ("cc-attribution", r"creative commons attribution", r"creativecommons org licenses by"),
    ("public-domain", r"public domain", r"creativecommons org licenses publicdomain"),
    ("crown-copyright", r"crown copyright", r"nationalarchives gov uk information management"),
    ("open-government", r"open government licen[cs]e", r"nationalarchives gov uk doc open government licence"),
    ("copyright", r"copyright(?: c)?(?: (?:19|20)[0-9][0-9])+", r"copyright gov"),
    ("proprietary", r"proprietary and confidential", r"proprietary license"),
    ("no-redistribution", r"(?:do not|may not be) redistribut(?:e|ed)", r"redistribution (?:is )?prohibited"),
)

# SPDX identifiers.
IDENTIFIERS = (
    ("mit", ("mit", "mit 0", "x11",)),
    ("apache-2.0", ("apache 2 0",)),
    ("apache-1.1", ("apache 1 1",)),
    ("bsd-2-clause", ("bsd 2 clause", "bsd 2 clause patent",)),
    ("bsd-3-clause", ("bsd 3 clause", "bsd 3 clause clear",)),
    ("bsd", ("0bsd", "bsd 4 clause", "bsd source code",)),
    ("gpl-1.0", ("gpl 1 0(?: only| or later)?",)),
    ("gpl-2.0", ("gpl 2 0(?: only| or later)?",)),
    ("gpl-3.0", ("gpl 3 0(?: only| or later)?",)),
    ("lgpl", ("lgpl 2 0(?: only| or later)?", "lgpl 2 1(?: only| or later)?", "lgpl 3 0(?: only| or later)?",)),
    ("agpl", ("agpl 1 0(?: only| or later)?", "agpl 3 0(?: only| or later)?",)),
    ("gfdl", ("gfdl 1 1(?: only| or later)?", "gfdl 1 2(?: only| or later)?", "gfdl 1 3(?: only| or later)?",)),
    ("mpl-1.1", ("mpl 1 1",)),
    ("mpl-2.0", ("mpl 2 0(?: no copyleft exception)?",)),
    ("epl", ("epl 1 0", "epl 2 0",)),
    ("cddl", ("cddl 1 0", "cddl 1 1",)),
    ("cpl", ("cpl 1 0",)),
    ("eupl", ("eupl 1 1", "eupl 1 2",)),
    ("isc", ("isc",)),
    ("zlib", ("zlib", "libpng 2 0",)),
    ("boost", ("bsl 1 0",)),
    ("artistic", ("artistic 1 0(?: perl)?", "artistic 2 0",)),
    ("python", ("psf 2 0", "python 2 0",)),
    ("php", ("php 3 0", "php 3 01",)),
    ("ruby", ("ruby",)),
    ("openssl", ("openssl",)),
    ("unlicense", ("unlicense",)),
    ("wtfpl", ("wtfpl",)),
    ("ofl", ("ofl 1 0", "ofl 1 1",)),
    ("odbl", ("odbl 1 0",)),
    ("odc-by", ("odc by 1 0",)),
    ("pddl", ("pddl 1 0",)),
    ("cc0", ("cc0 1 0",)),
    ("cc-attribution", ("cc by 1 0", "cc by 2 0", "cc by 2 5", "cc by 3 0", "cc by 4 0",)),
    ("cc-by-sa", ("cc by sa [1234] [05]",)),
    ("cc-by-nd", ("cc by nd [1234] [05]",)),
    ("cc-by-nc", ("cc by nc [1234] [05]",)),
    ("cc-by-nc-sa", ("cc by nc sa [1234] [05]",)),
    ("cc-by-nc-nd", ("cc by nc nd [1234] [05]",)),
)

# Usual abbreviations.
ABBREVIATIONS = (
    ("apache-2.0", ("apache2", "apachev2", "apache v2", "asl 2 0",)),
    ("gpl", ("gpl", "gnu gpl",)),
    ("gpl-2.0", ("gplv2", "gpl v2", "gpl 2", "gpl version 2",)),
    ("gpl-3.0", ("gplv3", "gpl v3", "gpl 3", "gpl version 3",)),
    ("lgpl", ("lgpl", "lgplv2", "lgplv2 1", "lgplv3", "lgpl v2 1", "lgpl v3",)),
    ("agpl", ("agpl", "agplv3", "agpl v3",)),
    ("gfdl", ("gfdl", "gnu fdl",)),
    ("mpl-1.1", ("mplv1 1", "mpl v1 1",)),
    ("mpl-2.0", ("mplv2", "mpl2", "mpl v2 0",)),
    ("epl", ("eplv1", "eplv2", "epl v1 0", "epl v2 0",)),
    ("cddl", ("cddl",)),
    ("eupl", ("eupl",)),
    ("boost", ("boost license",)),
    ("ofl", ("sil ofl",)),
    ("odbl", ("odbl",)),
    ("odc-by", ("odc by",)),
    ("pddl", ("pddl",)),
)

# Sentences that stand in a licence's own text or in the notice that it asks for.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "permission is hereby granted free of charge"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("apache-2.0", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-1.1", "this product includes software developed by the apache software foundation"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to public license"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software freely available from"),
    ("ofl", "this font software is licensed under the sil open font license"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("public-domain", "the author disclaims copyright to this source code"),
)

# Ways to mention a licence by name, in order of priority: pattern around the name, and confidence.
FORMS = (
    (r"(?:licensed|released|distributed|published|available|provided|covered)(?: to you)? (?:under|by)(?: the)?(?: terms of the)? {name}(?: license)?", 0.95),
    (r"(?:under|subject to)(?: the)?(?: terms(?: and conditions)? of)?(?: the)? {name}(?: license)?", 0.9),
    (r"{address}", 0.85),
    (r"{name} licen[cs]ed?", 0.8),
    (r"{name}", 0.6),
)
# Short names that are words of their own in other texts count only with a verb or the word licence.
_BARE = {"mit", "mit(?: expat)?", "isc", "bsd", "zlib(?: libpng)?", "ruby", "php", "x11", "openssl",
         "mit 0", "bsd source code", "libpng 2 0", "python 2 0", "psf 2 0", "php 3 0", "php 3 01"}
# Statements, which nothing is licensed under.
_STATEMENTS = {"crown-copyright", "copyright", "proprietary", "no-redistribution"}


def keyword(pattern: str) -> str:
    """The longest words that every match of a pattern holds; the last word may be only the start of one."""
    while (shorter := re.sub(r"\(\?[:=]([^()]*)\)[?+]?", lambda m: "\n " if all(x.endswith(" ") for x in m[1].split("|")) else "\n", pattern)) != pattern:
        pattern = shorter
    return max(re.findall(r"(?<= )[a-z0-9][a-z0-9 ]*", re.sub(r"\[[^]]*\][?+]?|.[?+]", "\n", pattern)), key=len).rstrip()


def _named(label: str, name: str) -> list[tuple[int, str, str, float]]:
    """Rules for the ways in which texts use a licence's name."""
    found = []
    for p, (form, confidence) in enumerate(FORMS, 2):
        if label in _STATEMENTS and form != "{name}" or name in _BARE and form == "{name}":
            continue
        if "{name}" not in form or form.startswith("{name} ") and re.search("licen[^ ]*$", name):
            continue
        # "Published by MIT" names a publisher.
        found.append((p, (form.replace("|by)", ")") if name in _BARE else form).format(name=name), label, confidence))
    return found


def _ranked_rules() -> list[tuple[int, str, str, float]]:
    """Priority, pattern, label and confidence of every signature rule, by priority."""
    known = [(0, f"spdx(?: license identifier)? {name}", label, 1.0) for label, names in IDENTIFIERS for name in names]
    known += [(1, sentence, label, 0.95) for label, sentence in SENTENCES]
    known += [(2 + p, address, label, confidence) for p, (form, confidence) in enumerate(FORMS) if form == "{address}" for label, _, address in LICENCES]
    known += [rule for label, name, _ in LICENCES for rule in _named(label, name)]
    known += [rule for label, names in IDENTIFIERS + ABBREVIATIONS for name in names for rule in _named(label, name)]
    return sorted(dict.fromkeys(known))


def rules() -> list[dict]:
    """Every signature rule, by priority (0 first): keyword, pattern, label and confidence."""
    return [{"priority": p, "keyword": keyword(f" {pattern}"), "pattern": f" {pattern}(?= )", "label": label, "confidence": confidence}
            for p, pattern, label, confidence in _ranked_rules()]


def _tagged_alternatives(text: Column) -> Column:
    """``text`` with "spdx" for each "or" and "and" between identifiers of one SPDX expression, so that all of them are tagged."""
    names = "|".join(sorted((name for _, names in IDENTIFIERS for name in names), key=len, reverse=True))
    exception = r"(?: with(?: [a-z0-9]+){1,3} (?:exception|note)(?: [0-9]+){0,2})?"
    # \G goes on where the last replacement ended: after an operator of the same expression.
    joined = rf"(\G(?!^)| spdx license identifier)( (?:{names}){exception}) (?:or|and)(?= )"
    return F.when(F.contains(text, F.lit(" spdx license identifier ")), F.regexp_replace(text, joined, "$1$2 spdx")).otherwise(text)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


# Items handled at a time, so that results are not copied again for every one of very many.
_CHUNK = 128


def _named_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, begin: Column, add: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``add`` yields (a list of ``kind``) for each item in order, all in one list; it also hands on a state, first ``begin``."""
    def collected(values: Column, state: Column, step: Callable[[Column, Column], Column], made: str) -> Column:
        return F.aggregate(values, F.struct(state.alias("state"), F.array().cast(f"array<{made}>").alias("made")), step)

    def one(s: Column, item: Column) -> Column:
        state, made = add(s["state"], item)
        return F.struct(state.alias("state"), F.concat(s["made"], made).alias("made"))

    def chunk(s: Column, part: Column) -> Column:
        return _named_once(collected(part, s["state"], one, kind), lambda r: F.struct(
            r["state"].alias("state"), F.concat(s["made"], F.array(r["made"])).alias("made")))

    parts = _named_once(items, lambda all_: F.when(F.size(all_) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _CHUNK).cast("int")), lambda n: F.slice(all_, n * _CHUNK + 1, F.lit(_CHUNK)))))
    return F.coalesce(F.flatten(collected(parts, begin, chunk, f"array<{kind}>")["made"]), F.array().cast(f"array<{kind}>"))


def _places(text: Column, pattern: Column) -> Column:
    """Start and end, in words, of every match of a pattern that begins with a word's space.

    Each word has one space before it, so the spaces between and within matches count words.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0))
    # Side by side, both lists are made once; the text after the last match has no match beside it.
    pairs = F.zip_with(between, found, lambda gap, m: F.struct(_spaces(gap).alias("gap"), _spaces(m).alias("size")))
    sizes = F.filter(pairs, lambda m: m["size"].isNotNull())

    def add(at: Column, m: Column) -> tuple[Column, Column]:
        start = at + m["gap"]
        end = start + m["size"]
        return end, F.array(F.struct(start.alias("start"), end.alias("end")))

    return _running(sizes, F.lit(0), add, "struct<start:int,end:int>")


def _phrase_places(text: Column, phrase: str, label: str) -> Column:
    return F.transform(_places(text, F.lit(f" {phrase}(?= )")), lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), F.lit(label).alias("label")))


_DETECTION = "struct<start:int,end:int,priority:int,label:string,confidence:double>"


def _standing(found: Column) -> Column:
    """Each detection once, in order of start, without those that lie within another of a higher, or with a longer one of their own, priority.

    In that order, whatever can cover a detection comes before it.  So it is enough to remember, for each priority, the
    span that ends last (of those, the longest).
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), d["priority"].alias("priority"), d["label"].alias("label"), d["confidence"].alias("confidence"))))
    kind = "struct<start:int,back:int,priority:int,label:string,confidence:double>"
    levels = 1 + max(p for p, *_ in _ranked_rules())
    begin = F.struct(F.array_repeat(F.struct(F.lit(-1).alias("end"), F.lit(0).alias("before")), levels).alias("last"),
                     F.lit(None).cast(kind).alias("previous"))

    def add(s: Column, d: Column) -> tuple[Column, Column]:
        span = F.struct((-d["back"]).alias("end"), (-d["start"]).alias("before"))
        above = F.array_max(F.slice(s["last"], F.lit(1), d["priority"]))
        hidden = (F.get(s["last"], d["priority"]) > span) | F.coalesce(above["end"] >= span["end"], F.lit(False)) | d.eqNullSafe(s["previous"])
        last = F.transform(s["last"], lambda e, p: F.when((p == d["priority"]) & (span > e), span).otherwise(e))
        return F.struct(last.alias("last"), d.alias("previous")), F.when(hidden, F.array().cast(f"array<{kind}>")).otherwise(F.array(d))

    return F.transform(_running(ordered, begin, add, kind), lambda d: F.struct(
        d["start"].alias("start"), (-d["back"]).alias("end"), d["priority"].alias("priority"), d["label"].alias("label"), d["confidence"].alias("confidence")))


def _any_word(starts: list[str]) -> str:
    by_letter = groupby(sorted(set(starts)), key=lambda s: s[0])
    return " (?:" + "|".join(f"{letter}(?:{'|'.join(s[1:] for s in group)})" for letter, group in by_letter) + ")"


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``n_words``, ``phrases`` (start, end, label) and ``detections`` that nothing suppresses.

    A detection has ``start`` and ``end`` (words, end excluded), ``priority``, ``label`` and ``confidence``.
    """
    # Words in lower case, each after one space, so that patterns and word numbers are simple.
    lowered = F.translate(F.coalesce(text_col, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.concat(F.lit(" "), F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++", " "), F.lit(" "))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.regexp_replace(spaced, "^ +| +$", " ").alias("text"))
    texts = texts.withColumn("text", _tagged_alternatives(F.col("text")))
    text = F.col("text")

    nothing = F.array().cast("array<struct<start:int,end:int,label:string>>")
    phrases = F.concat(*[_phrase_places(text, phrase, label) for phrase, label in PHRASES])
    table = rules()
    keywords = sorted({r["keyword"] for r in table})
    held = texts.select(
        "doc_id", "text", (_spaces(text) - 1).cast("long").alias("n_words"),
        F.when(text.rlike(_any_word([phrase for phrase, _ in PHRASES])), phrases).otherwise(nothing).alias("phrases"),
        F.when(text.rlike(_any_word(keywords)), F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(text, F.concat(F.lit(" "), k)))).alias("keywords"))

    table = F.from_json(F.lit(json.dumps(table)),
                        "array<struct<priority:int,keyword:string,pattern:string,label:string,confidence:double>>")
    fitting = F.filter(table, lambda r: F.array_contains("keywords", r["keyword"]))
    detected = F.flatten(F.transform(fitting, lambda r: F.transform(_places(text, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"),
        r["confidence"].alias("confidence")))))
    found = held.select("doc_id", "n_words", "phrases", F.when(F.col("keywords").isNotNull(), detected).alias("all"))
    empty = F.array().cast(f"array<{_DETECTION}>")
    return found.select("doc_id", "n_words", "phrases", F.when(F.size("all") > 0, _standing(F.col("all"))).otherwise(empty).alias("detections"))


def summary(scanned: DataFrame) -> DataFrame:
    """Counts, first and last place of the phrases, labels and score of each text."""
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base, more = F.col("phrases.label"), F.col("detections.label")
    best = F.greatest(F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
                      F.when(F.size("phrases") > 0, PHRASE_CONFIDENCE).otherwise(0.0))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"), best.alias("score"))
