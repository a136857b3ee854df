"""Licence rules on whole notices, wrapped lines and look-alikes."""

from __future__ import annotations

import re

from clickflow.llm import licences


KNOWN = dict(reversed(licences.known_sentences()))  # the first sentence of each identifier


def text(*names, join="\n"):
    return join.join(KNOWN[n] for n in names)


def test_rules(spark):
    wrapped = "MIT License\n\n" + text("mit-grant", "mit-notice", join="\n\n").replace(", ", ",\n")
    cases = {
        1: ("Released under the MIT License.", {"MIT"}),
        2: ("words words words\nLicensed under CC BY-NC 4.0.\nmore", {"CC-BY-NC-4.0"}),
        3: (wrapped, {"MIT"}),
        4: (text("bsd-grant", "bsd-source", "bsd-binary"), {"BSD-2-Clause"}),
        5: ("Intro.\n" + text("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", join="\n\n1. "), {"BSD-3-Clause"}),
        6: (text("mit-notice", "mit-grant"), set()),
        7: (text("apache-grant", "apache-terms", join=" ") + " " + "This work is licensed under the GNU General Public License, version 3.".upper(), {"Apache-2.0", "GPL-3.0-only"}),
        8: ("The license of this text is unknown. Licensed under nothing.", set()),
        9: (None, set()), 10: ("", set()), 11: ("license " * 50_000 + "\n" + "Released under the MIT License.", {"MIT"}),
    }
    docs = spark.createDataFrame([(i, t, "x", "y") for i, (t, _) in cases.items()],
                                 "doc_id long, text string, known string, line string")
    got = licences.licences(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted((i, name) for i, (_, want) in cases.items() for name in want)
    assert licences.licences(docs.limit(0)).count() == 0


def test_every_rule_is_found_in_its_own_sentences(spark):
    rows = [(i, text(*rule)) for i, (_, rule) in enumerate(licences.RULES)]
    got = licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(licences.RULES)]


def test_gpl_file_header(spark):
    header = """
# {} is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# {} is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
    docs = spark.createDataFrame([(i, header.format(n, n)) for i, n in enumerate(["This program", "Foobar"])],
                                 "doc_id long, text string")
    assert sorted((r.doc_id, r.licence) for r in licences.licences(docs).collect()) == [
        (0, "GPL-3.0-or-later"), (1, "GPL-3.0-or-later")]


def test_every_known_sentence_has_a_cue():
    for _, sentence in licences.known_sentences():
        assert re.search(licences.CUES.removeprefix("(?i)"), sentence, re.I)


# Standard notices as they stand at the head of files, and what they declare.
NOTICES = {
    "GPL-2.0-or-later": """
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "GPL-2.0-only": """# This program is free software; you can redistribute it and/or modify it
# under the terms of the GNU General Public License version 2 as published
# by the Free Software Foundation.
""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n",
    "Apache-2.0": "#!/bin/sh\n# SPDX-License-Identifier: Apache-2.0\nset -e\n",
    "MIT": "## License\nThis project is licensed under the MIT License - see the LICENSE file for details.\n",
}

LOOK_ALIKES = [
    "This project is not licensed under the MIT License.", "SPDX-License-Identifier: Nothing-1.0",
    "either version 2 of the License, or (at your option) any later version.", "GNU General Public License",
    "Permission to use this software is hereby granted.", "The public domain is large.",
    "you may not use this file except in compliance with the License.",
]


def test_standard_notices_and_look_alikes(spark):
    rows = [(i, notice) for i, notice in enumerate(NOTICES.values())] + [(100 + i, t) for i, t in enumerate(LOOK_ALIKES)]
    got = licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == list(enumerate(NOTICES))


def slow(text):
    """Licences of a text by looking up each sentence and line, then each rule."""
    form = lambda t: " ".join(re.findall(r"[^\W_]+", t.lower()))
    known = {form(t): name for name, t in licences.known_sentences()}
    found = []
    for sentence in re.split(r"(?<=[.!?:;])(?<!dentifier:)\s+|\n\s*\n", text):
        lines = list(dict.fromkeys([sentence, *sentence.split("\n")]))
        found += [known[form(t)] for t in lines if form(t) in known]
    has = lambda rule: any(found[i:i + len(rule)] == rule for i in range(len(found)))
    longer = lambda name, rule: any(has(r) for n, r in licences.RULES if n != name and len(r) > len(rule) and r[:len(rule)] == rule)
    return {name for name, rule in licences.RULES if has(rule) and not longer(name, rule)}


def test_made_up_mixtures_equal_a_direct_lookup(spark):
    import numpy as np
    rng = np.random.default_rng(8)
    parts = [*licences.SENTENCES.values(), *NOTICES.values(), *LOOK_ALIKES, "Some words.", "license", "é"]
    texts = [str(rng.choice(["\n", " ", "\n\n"])).join(rng.choice(parts, rng.integers(1, 7))) for _ in range(120)]
    got = licences.licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted((i, name) for i, t in enumerate(texts) for name in slow(t))
