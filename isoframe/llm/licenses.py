"""Find licence statements in documents with ordered signature rules.

Rules know how licences are named, the sentences of their own texts and their web
addresses. Texts are reduced to lower-case words with one space between them. A rule has a
few keywords, a pattern over such words, a label and a priority. A rule's pattern only
runs on documents that contain one of its keywords, and the keywords of a document come
from one intersection with the list of all keywords. Of overlapping detections,
one that lies within another of the same or a higher priority is dropped; equal
ones go to the rule that stands first.

Three base phrases are reported wherever their words stand together, whatever the
rules say. Words are runs of ASCII letters, digits and non-ASCII characters. A
null or empty text has no words, no labels and score 0.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoframe.sources.tables import table_path

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label | keywords | how the licence is named; more specific names stand first. Every text that
# a name matches has one of its keywords as a word. {v} is what may stand before a version.
_NAMES = """
agpl-3.0 | affero | (gnu )?affero general public licen[sc]e{v}3( 0)?
agpl | affero | (gnu )?affero general public licen[sc]e
agpl-3.0 | agpl agpl3 agplv3 | (gnu )?agpl{v}3( 0)?
agpl | agpl | (gnu )?agpl
lgpl-2.1 | lesser | (gnu )?lesser general public licen[sc]e{v}2 1
lgpl-3.0 | lesser | (gnu )?lesser general public licen[sc]e{v}3( 0)?
lgpl | lesser | (gnu )?lesser general public licen[sc]e
lgpl-2.0 | library | (gnu )?library general public licen[sc]e{v}2( 0)?
lgpl-2.1 | lgpl lgpl2 lgplv2 | (gnu )?lgpl{v}2 1
lgpl-2.0 | lgpl lgpl2 lgplv2 | (gnu )?lgpl{v}2( 0)?
lgpl-3.0 | lgpl lgpl3 lgplv3 | (gnu )?lgpl{v}3( 0)?
lgpl | lgpl | (gnu )?lgpl
gpl-2.0 | public | (gnu )?general public licen[sc]e{v}2( 0)?
gpl-3.0 | public | (gnu )?general public licen[sc]e{v}3( 0)?
gpl-2.0 | gpl gpl2 gplv2 | (gnu )?gpl{v}2( 0)?
gpl-3.0 | gpl gpl3 gplv3 | (gnu )?gpl{v}3( 0)?
gfdl | documentation | (gnu )?free documentation licen[sc]e
apache-2.0 | apache | apache( software)? licen[sc]e{v}2( 0)?
apache-2.0 | apache apache2 apachev2 | apache{v}2( 0)? licen[sc]ed?
apache-1.1 | apache | apache( software)? licen[sc]e{v}1 1
apache | apache | apache( software)? licen[sc]e
mit-0 | mit | mit no attribution( licen[sc]e)?
mit | mit | (the )?mit licen[sc]ed?
mit | expat | expat licen[sc]e
x11 | x11 | (mit )?x11 licen[sc]e
bsd-4-clause | bsd | ((4|four) clause|original) bsd licen[sc]e|bsd (4|four) clause( licen[sc]e)?
bsd-3-clause | bsd | ((3|three) clause|new|revised|modified) bsd licen[sc]e|bsd (3|three) clause( licen[sc]e)?
bsd-2-clause | bsd | ((2|two) clause|simplified|freebsd) bsd licen[sc]e|bsd (2|two) clause( licen[sc]e)?
0bsd | bsd 0bsd | zero clause bsd( licen[sc]e)?|0bsd
bsd | bsd | bsd( style)? licen[sc]ed?
isc | isc | isc licen[sc]e
mpl-1.1 | mozilla | mozilla public licen[sc]e{v}1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e{v}2( 0)?
mpl | mozilla | mozilla public licen[sc]e
epl-1.0 | eclipse | eclipse public licen[sc]e{v}1( 0)?
epl-2.0 | eclipse | eclipse public licen[sc]e{v}2( 0)?
edl | eclipse | eclipse distribution licen[sc]e
eupl-1.2 | european | european union public licen[sc]e({v}1 2)?
cddl-1.0 | distribution | common development and distribution licen[sc]e( cddl)?{v}1( 0)?
cddl | distribution | common development and distribution licen[sc]e
cpl-1.0 | common | common public licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
artistic-2.0 | artistic | artistic licen[sc]e{v}2( 0)?
artistic | artistic | artistic licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
bsl-1.1 | business | business source licen[sc]e
elastic-2.0 | elastic | elastic licen[sc]e({v}2( 0)?)?
sspl-1.0 | server | server side public licen[sc]e
zlib | zlib | (the )?zlib( libpng)? licen[sc]e
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
psf-2.0 | python | python software foundation licen[sc]e
ruby | ruby | ruby licen[sc]e
php-3.01 | php | php licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl licen[sc]e
ncsa | ncsa | (university of illinois )?ncsa open source licen[sc]e
ofl-1.1 | font | (sil )?open font licen[sc]e
odbl-1.0 | database | open (data commons )?(open )?database licen[sc]e
odc-by | commons | open data commons attribution licen[sc]e
pddl | dedication | public domain dedication and licen[sc]e
ogl-uk-3.0 | government | open government licen[sc]e({v}3( 0)?)?
afl-3.0 | academic | academic free licen[sc]e
osl-3.0 | open | open software licen[sc]e
openrail | openrail rail | (creativeml |bigscience )?(openrail( m)?|open rail m)( licen[sc]e)?|open rail licen[sc]e
llama | llama | llama( [2-4]( [0-9])?)? community licen[sc]e
cc-by-nc-nd | cc | cc by nc nd( [1-4]( [05])?)?
cc-by-nc-sa | cc | cc by nc sa( [1-4]( [05])?)?
cc-by-nc | cc | cc by nc( [1-4]( [05])?)?
cc-by-nd | cc | cc by nd( [1-4]( [05])?)?
cc-by-sa | cc | cc by sa( [1-4]( [05])?)?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc-by-nc-nd | attribution | (creative commons )?attribution non ?commercial no ?deriv(ative)?(s| works)
cc-by-nc-sa | attribution | (creative commons )?attribution non ?commercial share ?alike
cc-by-nc | attribution | (creative commons )?attribution non ?commercial
cc-by-nd | attribution | (creative commons )?attribution no ?deriv(ative)?(s| works)
cc-by-sa | attribution | (creative commons )?attribution share ?alike
cc-by | attribution | creative commons attribution( [1-4] [05])?( international| unported| generic)?( licen[sc]e)?
creative-commons | creative | creative commons( licen[sc]e)?
public-domain | domain | (in|into) the public domain
"""

# Identifiers that are also common words or short, so they name a licence only after words that announce one.
_IDENTIFIERS = """
mit-0 | mit | mit 0
mit | mit | mit
x11 | x11 | x11
isc | isc | isc
zlib | zlib | zlib
apache-2.0 | apache apache2 apachev2 | apache{v}2( 0)?
apache-1.1 | apache | apache 1 1
gpl | gpl | gpl
gfdl | gfdl | gfdl( 1 [1-3])?
mpl-1.1 | mpl | mpl{v}1 1
mpl-2.0 | mpl mpl2 mplv2 | mpl{v}2( 0)?
epl-1.0 | epl | epl{v}1( 0)?
epl-2.0 | epl epl2 eplv2 | epl{v}2( 0)?
eupl-1.2 | eupl | eupl{v}1 2
cddl-1.0 | cddl | cddl{v}1 0
cpl-1.0 | cpl | cpl 1 0
ms-pl | ms | ms pl
ms-rl | ms | ms rl
artistic-2.0 | artistic | artistic 2 0
bsl-1.0 | bsl | bsl 1 0
bsl-1.1 | busl | busl 1 1
elastic-2.0 | elastic | elastic 2 0
sspl-1.0 | sspl | sspl 1 0
psf-2.0 | psf python | (psf|python) 2 0
ruby | ruby | ruby
php-3.01 | php | php 3 01
postgresql | postgresql | postgresql
openssl | openssl | openssl
ncsa | ncsa | ncsa
ofl-1.1 | ofl | ofl 1 1
odbl-1.0 | odbl | odbl 1 0
odc-by | odc | odc by 1 0
pddl | pddl | pddl 1 0
ogl-uk-3.0 | ogl | ogl uk 3 0
afl-3.0 | afl | afl 3 0
osl-3.0 | osl | osl 3 0
cc-by | cc | cc by( [1-4]( [05])?)?
"""

# Sentences of the licences' own texts and file headers, and the addresses of licences.
# {grant} and {forms} open several licences, which what follows tells apart; {..} is up to 90 words.
_NOTICES = """
mit-0 | hereby | {grant}{..} furnished to do so the software is provided as is
ncsa | hereby | {grant}( the software)? to deal with the software without restriction
mit | hereby | {grant}
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[sc]e
bsd-4-clause | redistribution | {forms}{..} all advertising materials mentioning features or use of this software{..} (neither the names?|the names?) of
bsd-3-clause | redistribution | {forms}{..} (neither the names? of|the names? of [^ ]+( [^ ]+){0,6} may not be used to endorse)
bsd-2-clause | redistribution | {forms}{..} materials provided with the distribution this software is provided by
bsd | redistribution | {forms}
0bsd | hereby | {use} for any purpose with or without fee is hereby granted the software is provided
isc | hereby | {use} for any purpose with or without fee is hereby granted
postgresql | hereby | {use} and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd | hereby | {use} and its documentation for any purpose( and)? without fee is hereby granted
zlib | anyone | permission is granted to anyone to use this software for any purpose including commercial applications
unlicense | unencumbered | this is free and unencumbered software released into the public domain
openssl | openssl | software developed by the openssl project for use in the openssl toolkit
agpl-3.0 | affero | (gnu )?affero general public licen[sc]e {fsf} version 3
lgpl-2.0 | foundation | (gnu )?library general public licen[sc]e {fsf} version 2
lgpl-2.1 | foundation | (gnu )?lesser general public licen[sc]e {fsf} version 2( 1)?
lgpl-3.0 | foundation | (gnu )?lesser general public licen[sc]e {fsf} version 3
gpl-2.0 | foundation | (gnu )?general public licen[sc]e {fsf} version 2
gpl-3.0 | foundation | (gnu )?general public licen[sc]e {fsf} version 3
cc-by-nc-nd | creativecommons | creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc-by-nd | creativecommons | creativecommons org licenses by nd
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
public-domain | creativecommons | creativecommons org publicdomain mark
apache-2.0 | apache | apache org licenses license 2 0
agpl-3.0 | gnu | gnu org licenses agpl( 3 0)?
lgpl-2.1 | gnu | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 | gnu | gnu org licenses lgpl 3 0
lgpl | gnu | gnu org licenses lgpl
gpl-2.0 | gnu | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 | gnu | gnu org licenses gpl 3 0
gpl | gnu | gnu org licenses gpl
gfdl | gnu | gnu org licenses fdl
mpl-2.0 | mpl | mozilla org mpl 2 0
mpl-1.1 | mpl | mozilla org mpl (mpl )?1 1
epl-2.0 | epl | eclipse org legal epl (v )?2 0
epl-1.0 | epl | eclipse org legal epl v ?10
bsl-1.0 | boost | boost org license 1 0
mit | opensource | opensource org licen[sc]es? mit
isc | opensource | opensource org licen[sc]es? isc
apache-2.0 | opensource | opensource org licen[sc]es? apache 2 0
bsd-2-clause | opensource | opensource org licen[sc]es? bsd 2 clause
bsd-3-clause | opensource | opensource org licen[sc]es? bsd 3 clause
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
odc-by | opendatacommons | opendatacommons org licenses by
pddl | opendatacommons | opendatacommons org licenses pddl
"""

_SHARED = {
    "{v}": "( version| ?v)? ?",
    "{grant}": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "{forms}": "redistribution and use in source and binary forms with or without modification are permitted",
    "{use}": "permission to use copy modify and( or)? distribute this software",
    "{fsf}": "as published by the free software foundation( either| in)?",
    "{..}": "( [^ ]+){0,90}?",
}

# An identifier may follow up to three others in one expression, such as "(MIT OR Apache-2.0)".
# Written out, as a look-behind takes no repeated groups.
_MORE_WORDS = "(([0-9a-z]{1,2}|clause|only|later|with [a-z]{1,12} exception) )?" * 6
_EXPRESSION = f"([a-z0-9]{{2,12}} {_MORE_WORDS}(and|or) )?" * 3

_UNDER = (r"(licen[sc]ed|released|distributed|published|available|provided|redistributed?) (under|subject to) "
          r"((the )?(terms|conditions) (and conditions )?of )?((a|an|the) )?(gnu )?")
_BASE_SCORE = 0.4


def _listed(names: str) -> list[tuple[str, list[str], str]]:
    for short, pattern in _SHARED.items():
        names = names.replace(short, pattern)
    rows = [[part.strip() for part in line.split(" | ", 2)] for line in names.strip().splitlines()]
    return [(label, keywords.split(), name) for label, keywords, name in rows]


def signature_rules() -> list[dict]:
    """All rules in order: identifiers in file headers, licence texts, licences that something is under, and plain names.

    All but the last say more than a name alone, so they have a higher priority and score.
    """
    names, identifiers = _listed(_NAMES), _listed(_IDENTIFIERS)
    header = f"(?<= spdx licen[sc]e identifier {_EXPRESSION})"
    rules = [(3, 1.0, label, ["spdx"], f"(?<= )(?=({name}) ){header}({name})(?= )") for label, _, name in names + identifiers]
    rules += [(2, 0.9, label, words, f"(?<= )({text})(?= )") for label, words, text in _listed(_NOTICES)]
    rules += [(2, 0.9, label, words, f"(?<= ){_UNDER}({name})(?= )") for label, words, name in names + identifiers]
    rules += [(1, 0.6, label, words, f"(?<= )({name})(?= )") for label, words, name in names]
    return [{"order": number, "label": label, "keywords": words, "priority": priority, "score": score, "pattern": pattern}
            for number, (priority, score, label, words, pattern) in enumerate(rules)]


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's pattern matches: its start and end in ``words``."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    between = F.split(words, rule["pattern"], -1)
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state, pair):
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda hit, gap: F.struct(
        hit.alias("hit"), gap.alias("gap")))
    return F.aggregate(pairs, none, add, lambda state: state["spans"])


def _surviving(hits: Column) -> Column:
    """Labels and scores of the detections that no other one of at least their priority contains.

    Hits come sorted by start, the longest first, so a hit is contained exactly when
    an earlier one of such a priority reaches its end. ``reach`` keeps the furthest
    end for each priority.
    """
    start = F.struct(F.array(F.lit(0), F.lit(0), F.lit(0)).alias("reach"),
                     F.array().cast("array<struct<label:string,score:double>>").alias("kept"))

    def step(state, hit):
        inside = F.element_at(state["reach"], hit["priority"]) >= hit["end"]
        reach = F.transform(state["reach"], lambda end, i: F.when(
            i < hit["priority"], F.greatest(end, hit["end"])).otherwise(end))
        one = F.array(F.struct(hit["label"].alias("label"), hit["score"].alias("score")))
        return F.struct(reach.alias("reach"), F.when(inside, state["kept"]).otherwise(
            F.array_union(state["kept"], one)).alias("kept"))

    return F.aggregate(hits, start, step, lambda state: state["kept"])


def license_statements(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    Returns the word count, the places of the base phrases (how many, the first and
    the last word at which one starts, else null), the base labels, all labels, and
    how surely the document states a licence, from 0 to 1.
    """
    rules = signature_rules()
    rule_type = "array<struct<order:int,label:string,keywords:array<string>,priority:int,score:double,pattern:string>>"
    rule_table = F.from_json(F.lit(json.dumps(rules)), rule_type)
    keywords = F.array(*[F.lit(k) for k in sorted({k for r in rules for k in r["keywords"]})])

    # Lower-casing all letters equals lower-casing A-Z here: no other letter becomes one of a base phrase.
    apart = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    words = docs.select("doc_id", F.concat(F.lit(" "), F.trim(F.lower(apart)), F.lit(" ")).alias("words"))
    words = words.withColumn("split", F.filter(F.split("words", " "), lambda w: w != ""))
    words = words.select("doc_id", "words", F.size("split").alias("n_words"),
                         F.array_intersect("split", keywords).alias("present"))

    def places(phrase):
        return F.when(F.contains("words", F.lit(f" {phrase} ")),
                      F.regexp_count("words", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0)

    first = [F.when(F.contains("words", F.lit(f" {p} ")), _spaces(F.substring_index("words", f" {p} ", 1)))
             for p in BASE_PHRASES]
    last = [F.when(F.contains("words", F.lit(f" {p} ")), F.col("n_words") - len(p.split()) - _spaces(
        F.substring_index("words", f" {p} ", -1))) for p in BASE_PHRASES]
    base = F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), label)
                                     for p, label in BASE_PHRASES.items()]))

    candidates = F.filter(rule_table, lambda r: F.arrays_overlap("present", r["keywords"]))
    hits = F.flatten(F.transform(candidates, lambda r: F.transform(_places(F.col("words"), r), lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("longest"), (-r["priority"]).alias("highest"), r["order"].alias("order"),
        s["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"), r["score"].alias("score")))))
    found = words.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        sum(places(p) for p in BASE_PHRASES).cast("long").alias("n_base"),
        F.least(*first).cast("long").alias("first_word"), F.greatest(*last).cast("long").alias("last_word"),
        base.alias("base"),
        F.when(F.size("present") > 0, _surviving(F.array_sort(hits))).alias("kept"))
    scores = F.coalesce(F.array_max("kept.score"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("kept.label", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.greatest(scores, F.when(F.size("base") > 0, _BASE_SCORE).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return license_statements(spark.read.parquet(table_path(root, "documents")))
