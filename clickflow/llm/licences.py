"""Licence notices in texts, recognised by their sentences.

A text is cut into sentences; normalised, they are looked up among known licence sentences.
The identifiers found, in order, are matched against rules: a licence is named by one
sentence or by several in a fixed order, whatever stands between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus

# Sentences of public licences and of their standard notices.  Texts are cut after colons and
# semicolons too, so none goes on after one.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without "
                 "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                 "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                 "Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-terms": "you may not use this file except in compliance with the License.",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation;",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "version 2 as published by the Free Software Foundation.",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version.",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                  "as published by the Free Software Foundation;",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version.",
    "agpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                  "as published by the Free Software Foundation;",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version.",
    "version-2": "version 2 of the License.",
    "version-2-later": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1-later": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3-later": "either version 3 of the License, or (at your option) any later version.",
    "mpl2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided "
                  "with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                      "neighboring rights to this software to the public domain worldwide.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

# SPDX identifier and the names by which notices call the licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later", "GPLv2 or later"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later", "GPLv3 or later"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License, version 2.1 or later"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License, version 3 or later"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License, version 3 or later"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["Unlicense"],
}

# The usual sentences that name a licence, for every name, article and ending.
OPENINGS = ["", "Code ", *(f"This {thing} is " for thing in ("project", "work", "software", "program", "library", "file", "code", "package"))]
VERBS = ["licensed", "released", "distributed", "available"]
ARTICLES = ["", "the ", "a "]
ENDINGS = ["", " - see the LICENSE file for details", ", see the LICENSE file"]

# SPDX identifier and the ordered sentences that show it.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]), ("Apache-2.0", ["apache-grant", "apache-terms"]),
    ("GPL-2.0-only", ["gpl2-terms"]), ("GPL-2.0-only", ["gpl-terms", "version-2"]),
    ("GPL-2.0-or-later", ["gpl-terms", "version-2-later"]), ("GPL-3.0-or-later", ["gpl-terms", "version-3-later"]),
    ("GPL-3.0-or-later", ["gpl3-later"]), ("LGPL-2.1-or-later", ["lgpl-terms", "version-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3-later"]), ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "version-3-later"]), ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("MPL-2.0", ["mpl2-subject"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-and"]), ("0BSD", ["0bsd-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC0-1.0", ["cc0-dedication"]), ("Unlicense", ["unlicense-grant"]),
    *((licence, [f"{licence}-name"]) for licence in NAMES),
]

# Every known sentence has one of these, so other texts need no cutting.
CUES = "(?i)licen[sc]e|permission|copyright|redistribut|public domain|(?:licensed|released|distributed|available) under"

# A licence's identifier belongs to the line that announces it.
_END = r"(?<=[.!?:;])(?<!(?i:license-identifier:))\s+|\n\s*\n"


def known_sentences() -> list[tuple[str, str]]:
    """(known, text) of every sentence that tells a licence; one identifier may have many."""
    named = [(f"{licence}-name", f"{opening}{verb} under {article}{name}{ending}")
             for licence, names in NAMES.items() for name in names for opening in OPENINGS for verb in VERBS
             for article in ARTICLES for ending in ENDINGS]
    lines = [(f"{licence}-name", f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    return [*SENTENCES.items(), *lines, *named]


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def licence_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, sentence, line, known): known sentences and where they stand.

    A sentence may run over several lines or fill one line of an unpunctuated passage, so
    both the whole sentence and its lines are looked up.
    """
    known = docs.sparkSession.createDataFrame(known_sentences(), "known string, text string").select(
        "known", normalised(F.col("text")).alias("_form")).distinct()
    sentences = docs.where(F.col("text").rlike(CUES)).select(
        "doc_id", F.posexplode(F.split("text", _END)).alias("sentence", "_text")).where(
        F.col("_text").rlike(CUES))
    readings = F.array_distinct(F.concat(F.array("_text"), F.split("_text", "\n")))
    return (sentences.select("doc_id", "sentence", F.posexplode(readings).alias("line", "_text"))
            .withColumn("_form", normalised(F.col("_text")))
            .join(F.broadcast(known), "_form").select("doc_id", "sentence", "line", "known"))


def _is(name: str) -> Callable[[Column], Column]:
    return lambda found: found.known == name


def licences(docs: DataFrame) -> DataFrame:
    """(doc_id, licence, first_sentence) for each licence found in a document.

    A rule holds if its sentences follow each other among the known ones of the document.  A
    licence whose rule is the beginning of a longer rule that also holds is not reported.
    Null and empty texts have no licence.  Rows with equal ids count as one document, and so do all
    rows without an id.
    """
    found = licence_sentences(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    per_doc = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("sentence", "line", "known"))).alias("found"))
    ids = F.concat(F.lit(" "), F.array_join(F.col("found.known"), " "), F.lit(" "))
    shown = lambda rule: F.col("ids").contains(f" {' '.join(rule)} ")
    results = []
    for name, rule in RULES:
        holds = shown(rule)
        for other, longer in RULES:
            if len(longer) > len(rule) and longer[:len(rule)] == rule and other != name:
                holds = holds & ~shown(longer)
        start = F.element_at(F.filter("found", _is(rule[0])), 1).sentence
        results.append(F.when(holds, F.struct(F.lit(name).alias("licence"), start.alias("first_sentence"))))
    return (per_doc.withColumn("ids", ids).select("doc_id", F.explode(F.array_compact(F.array(*results))).alias("r"))
            .groupBy("doc_id", "r.licence").agg(F.min("r.first_sentence").alias("first_sentence")))


def run_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    return licences(read_corpus(spark, data_dir, "documents"))
