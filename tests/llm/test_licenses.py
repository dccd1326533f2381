"""Licence statements: base phrases against a word-by-word search, rules on small texts."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from isoframe.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_of_whole_tables(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).collect()}
    rows = licenses.document_licenses(spark, odd).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_rules_and_suppression(spark):
    # Statements made up for the test, with the labels they should get.
    cases = {
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "an Apache licence, then Apache License 2.0": "apache,apache-2.0",
        "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
        "SPDX-License-Identifier: MIT License": "mit",
        "CC BY-NC 4.0; cc-by cc by": "cc-by,cc-by-nc",
        "cc by cc by": "cc-by",
        "ALL RIGHTS  reserved.": "reserved",
        "GENERAL PUBLİC LICENSE": "",
        "apache helicopters and mit people": "",
        "": "", None: "",
    }
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(cases)] * 2, "doc_id INT, text STRING") \
        .selectExpr("*", "'x' AS words", "1 AS labels")
    rows = licenses.license_statements(frame).collect()
    texts = list(cases)
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert r.labels == cases[texts[r.doc_id]], texts[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id])


# Usual ways to name a licence, put together for the test, and the label each should get.
NAMES = """
GNU Affero General Public License v3.0 = agpl-3.0,gpl | Affero General Public License = agpl,gpl | AGPLv3 = agpl-3.0
the AGPL = agpl | GNU Lesser General Public License, version 2.1 = gpl,lgpl-2.1 | LGPL = lgpl | LGPL-2.1 = lgpl-2.1
GNU Lesser General Public License v3 = gpl,lgpl-3.0 | Lesser General Public License = gpl,lgpl | LGPLv2 = lgpl-2.0
GNU Library General Public License v2 = gpl,lgpl-2.0 | LGPL3 = lgpl-3.0 | GPL2 = gpl-2.0 | GPLv2 = gpl-2.0 | GPL v2 = gpl-2.0
GNU General Public License version 2 = gpl,gpl-2.0 | GNU General Public License v3.0 = gpl,gpl-3.0 | GPLv3 = gpl-3.0
GNU Free Documentation License = gfdl | Apache License, Version 2.0 = apache-2.0 | Apache 2.0 license = apache-2.0
Apache Software License 1.1 = apache-1.1 | Apache License = apache | MIT No Attribution = mit-0 | MIT-licensed = mit
Expat License = mit | X11 License = x11 | original BSD license = bsd-4-clause | BSD 3-Clause License = bsd-3-clause
Simplified BSD License = bsd-2-clause | 0BSD = 0bsd | Zero-Clause BSD = 0bsd | BSD-style license = bsd | ISC License = isc
Mozilla Public License 1.1 = mpl-1.1 | Mozilla Public License, v. 2.0 = mpl-2.0 | Mozilla Public License = mpl
Eclipse Public License - v 1.0 = epl-1.0 | Eclipse Public License 2.0 = epl-2.0 | Eclipse Distribution License = edl
European Union Public Licence v1.2 = eupl-1.2 | Common Development and Distribution License 1.0 = cddl-1.0
Common Development and Distribution License = cddl | Common Public License = cpl-1.0 | Microsoft Public License = ms-pl
Microsoft Reciprocal License = ms-rl | Artistic License 2.0 = artistic-2.0 | Artistic License = artistic
Boost Software License = bsl-1.0 | Business Source License = bsl-1.1 | Elastic License 2.0 = elastic-2.0
Server Side Public License = sspl-1.0 | zlib/libpng license = zlib | The Unlicense = unlicense | WTFPL = wtfpl
Python Software Foundation License = psf-2.0 | Ruby License = ruby | PHP License = php-3.01 | PostgreSQL License = postgresql
OpenSSL License = openssl | University of Illinois/NCSA Open Source License = ncsa | SIL Open Font License = ofl-1.1
Open Data Commons Open Database License = odbl-1.0 | Open Data Commons Attribution License = odc-by
Public Domain Dedication and License = pddl | Open Government Licence v3.0 = ogl-uk-3.0 | Academic Free License = afl-3.0
Open Software License = osl-3.0 | CreativeML Open RAIL-M = openrail | BigScience OpenRAIL-M = openrail
Llama 3.1 Community License = llama | CC BY-NC-ND 4.0 = cc-by,cc-by-nc-nd | CC BY-NC-SA = cc-by,cc-by-nc-sa
CC BY-NC = cc-by,cc-by-nc | CC BY-ND = cc-by,cc-by-nd | CC BY-SA 3.0 = cc-by,cc-by-sa | CC0 1.0 Universal = cc0-1.0
Attribution-NonCommercial-NoDerivs 3.0 = cc-by-nc-nd | Attribution-NonCommercial-Share Alike = cc-by-nc-sa
Attribution-Non-Commercial = cc-by-nc | Creative Commons Attribution-NoDerivatives = cc-by-nd
Attribution-ShareAlike = cc-by-sa | Creative Commons Attribution 4.0 International License = cc-by
Creative Commons = creative-commons | released into the public domain = public-domain
"""
HEADERS = """
MIT = mit | MIT-0 = mit-0 | X11 = x11 | ISC = isc | Zlib = zlib | Apache-2.0 = apache-2.0 | Apache-1.1 = apache-1.1
GPL-2.0-or-later = gpl-2.0 | GPL-3.0-only = gpl-3.0 | LGPL-2.1-only = lgpl-2.1 | AGPL-3.0 = agpl-3.0 | GFDL-1.3 = gfdl
BSD-2-Clause = bsd-2-clause | BSD-3-Clause = bsd-3-clause | 0BSD = 0bsd | MPL-1.1 = mpl-1.1 | MPL-2.0 = mpl-2.0
EPL-1.0 = epl-1.0 | EPL-2.0 = epl-2.0 | EUPL-1.2 = eupl-1.2 | CDDL-1.0 = cddl-1.0 | CPL-1.0 = cpl-1.0 | MS-PL = ms-pl
MS-RL = ms-rl | Artistic-2.0 = artistic-2.0 | BSL-1.0 = bsl-1.0 | BUSL-1.1 = bsl-1.1 | Elastic-2.0 = elastic-2.0
SSPL-1.0 = sspl-1.0 | PSF-2.0 = psf-2.0 | Ruby = ruby | PHP-3.01 = php-3.01 | PostgreSQL = postgresql | OpenSSL = openssl
NCSA = ncsa | OFL-1.1 = ofl-1.1 | ODbL-1.0 = odbl-1.0 | ODC-By-1.0 = odc-by | PDDL-1.0 = pddl | OGL-UK-3.0 = ogl-uk-3.0
AFL-3.0 = afl-3.0 | OSL-3.0 = osl-3.0 | CC-BY-4.0 = cc-by | CC-BY-SA-4.0 = cc-by,cc-by-sa | CC0-1.0 = cc0-1.0 | GPL = gpl
(MIT OR Apache-2.0) = apache-2.0,mit | Apache-2.0 WITH LLVM-exception OR GPL-2.0-or-later OR MIT = apache-2.0,gpl-2.0,mit
MIT Copyright Stanford and Ruby = mit
"""


def listed(statements):
    return [tuple(s.strip().split(" = ")) for line in statements.strip().splitlines() for s in line.split(" | ")]


def test_usual_ways_to_state_each_licence(spark):
    cases = [(t, labels, 0.4) for t, labels in listed(NAMES)]
    cases += [(f"# SPDX-License-Identifier: {t}", labels, 1.0) for t, labels in listed(HEADERS)]
    cases += [(f"Licensed under {t}.", labels, 0.9) for t, labels in listed(HEADERS)[:-3]]
    frame = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id INT, text STRING")
    got = {r.doc_id: r for r in licenses.license_statements(frame).collect()}
    wrong = [(c, got[i].labels, got[i].score) for i, c in enumerate(cases) if got[i].labels != c[1] or got[i].score < c[2]]
    assert not wrong


def test_every_name_is_tried_and_has_its_keyword():
    texts = [" " + " ".join(WORD.findall(t.translate(LOWER))) + " " for t, _ in listed(NAMES)]
    for rule in licenses.signature_rules():
        found = [t for t in texts if re.search(rule["pattern"], t)] if rule["priority"] == 1 else []
        assert found or rule["priority"] > 1, rule
        assert all(set(rule["keywords"]) & set(t.split()) for t in found), rule


# Standard notices with made-up owners, and the labels they should get.
GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
FORMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. """
ENDORSE = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse products. "
USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
FSF = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
NOTICES = {
    GRANT + ", subject to the following conditions: The above notice shall be included.": "mit",
    GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\".": "mit-0",
    FORMS + "THIS SOFTWARE IS PROVIDED BY THE OWNER": "bsd-2-clause",
    FORMS + "3. " + ENDORSE + "THIS SOFTWARE IS PROVIDED BY THE OWNER": "bsd-3-clause",
    FORMS + "3. All advertising materials mentioning features or use of this software must display the following "
            "acknowledgement: made by the owner. 4. " + ENDORSE: "bsd-4-clause",
    USE + ", provided that the above copyright notice appears in all copies.": "isc",
    USE + ". THE SOFTWARE IS PROVIDED \"AS IS\".": "0bsd",
    "Licensed under the Apache License, Version 2.0; see http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "under the terms of the GNU General Public License " + FSF.format(3): "gpl,gpl-3.0",
    "under the terms of the GNU General Public License " + FSF.format(2): "gpl,gpl-2.0",
    "under the terms of the GNU Lesser General Public License " + FSF.format("2.1"): "gpl,lgpl-2.1",
    "under the terms of the GNU Affero General Public License " + FSF.format(3): "agpl-3.0,gpl",
    "subject to the terms of the Mozilla Public License, v. 2.0. See http://mozilla.org/MPL/2.0/.": "mpl-2.0",
    "https://creativecommons.org/licenses/by/4.0/": "cc-by", "http://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": "cc-by-nc-nd", "creativecommons.org/publicdomain/zero/1.0": "cc0-1.0",
    "https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0", "https://opensource.org/licenses/MIT": "mit",
}


def test_standard_notices_and_addresses(spark):
    frame = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id INT, text STRING")
    rows = licenses.license_statements(frame).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(NOTICES.values()) and min(r.score for r in rows) >= 0.9


def test_suppression_equals_comparing_all_pairs(spark):
    rng = random.Random(11)
    cases = []
    for case in range(300):
        hits = [(start, start + rng.randrange(1, 8), rng.randrange(1, 4), order)
                for order, start in enumerate(rng.randrange(8) for _ in range(rng.randrange(7)))]
        cases.append((case, [(s, -e, -p, o, e, p, f"label {o}", 0.5) for s, e, p, o in hits]))
    kind = "start:int,longest:int,highest:int,order:int,end:int,priority:int,label:string,score:double"
    frame = spark.createDataFrame(cases, f"case INT, hits array<struct<{kind}>>")
    got = {r.case: {k.label for k in r.kept} for r in frame.select(
        "case", licenses._surviving(F.array_sort("hits")).alias("kept")).collect()}

    def hides(a, b):
        """Whether detection ``a`` covers ``b``; of two equal places the higher priority, then the earlier rule stays."""
        if (a[0], a[4]) == (b[0], b[4]):
            return (-a[5], a[3]) < (-b[5], b[3])
        return a[5] >= b[5] and a[0] <= b[0] and a[4] >= b[4]

    assert got == {case: {b[6] for b in hits if not any(hides(a, b) for a in hits if a is not b)} for case, hits in cases}


def test_empty_table_and_rule_count(spark):
    assert licenses.license_statements(spark.createDataFrame([], "doc_id LONG, text STRING")).count() == 0
    assert len(licenses.signature_rules()) > 200
