"""Licences of files, from notices in their text and from the folders above them.

The passages of a text that speak of a licence, from a single line to the whole
text, are compared with the wording of known licences by TF-IDF cosine: titles,
usual sentences, file headers and full texts.  Line breaks and comment signs do
not count.  An SPDX tag is taken at its word.  A file without a notice of its
own takes the licence of the nearest folder above it that holds a licence file.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftgraph.llm.storage import broadcast_if_small, kept

_GNU_HEADER = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General Public License "
    "as published by the Free Software Foundation, {version}.\n\nThis {what} is distributed in the hope that it will be useful, but "
    "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{name}General Public License for more details.\n\nYou should have received a copy of the GNU {name}General Public License along "
    "with this {what}. If not, see <https://www.gnu.org/licenses/>."
)
_GNU = {"GPL-2.0": ("", "program"), "GPL-3.0": ("", "program"), "LGPL-2.1": ("Lesser ", "library"), "LGPL-3.0": ("Lesser ", "library"), "AGPL-3.0": ("Affero ", "program")}

#: Titles and usual sentences of licence notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": (
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "GPL-3.0-only": ("GPLv3", "GPL 3.0", "This work is licensed under the GNU General Public License, version 3."),
    "GPL-2.0-only": ("GPLv2", "GPL 2.0", "This program is licensed under the GNU General Public License, version 2."),
    "LGPL-2.1-only": ("LGPLv2.1", "LGPL 2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    "LGPL-3.0-only": ("LGPLv3", "LGPL 3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    "AGPL-3.0-only": ("AGPLv3", "AGPL 3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "Use of this source code is governed by a BSD-style license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "ISC": ("ISC License",),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: Full texts that differ from another one mainly in the name: its identifier, and the name in both.
RENAMED = {
    "AGPL-3.0-only": ("GPL-3.0-only", "General Public License", "Affero General Public License"),
    "CC-BY-SA-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC-BY-4.0", "Attribution 4.0", "Attribution-NonCommercial 4.0"),
}
LEGAL_WORDS = r"(?i)licen[cs]e|redistribut|public domain|hereby granted|permission to use|\bCC[ -](?:BY|0)|\b[AL]?GPL"
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
#: A line without letters or digits ends a paragraph; a full stop before a capital ends a sentence.
PARAGRAPH_END, SENTENCE_END = r"\n[^\p{L}\p{N}]*\n", r"(?<=[.!?])\s+(?=\p{Lu})"
#: Paragraphs in a row that are compared together, besides single ones and the whole text.
PARAGRAPHS = (3, 5)
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)[^/]*$"


def known_wordings() -> list[tuple[str, str]]:
    """``(license, wording)``: titles, sentences, file headers and full texts."""
    full = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in Path(__file__).with_name("license_texts").glob("*.txt")}
    full |= {name: full[other].replace(old, new) for name, (other, old, new) in RENAMED.items()}
    found = [(name, text) for name, texts in TEMPLATES.items() for text in texts] + list(full.items())
    for name, (kind, what) in _GNU.items():
        number = name.split("-")[1].removesuffix(".0")
        for ending, version in (
            ("only", f"version {number} of the License"),
            ("or-later", f"either version {number} of the License, or (at your option) any later version"),
        ):
            header = _GNU_HEADER.format(what=what, name=kind, version=version)
            found += [(f"{name}-{ending}", header), (f"{name}-{ending}", header.split("\n")[0])]
    return found


def _terms(df: DataFrame) -> DataFrame:
    """``key, word, tf`` of the column ``notice``; further uses of a word count ever less."""
    words = F.filter(F.split(F.lower("notice"), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")
    return df.select("key", F.explode(words).alias("word")).groupBy("key", "word").agg((F.log(F.count(F.lit(1))) + 1).alias("tf"))


def matched_notices(notices: DataFrame, least_cosine: float = 0.7) -> DataFrame:
    """``notice, license, cosine, covered`` of distinct notices: the closest wording that is close enough.

    A word weighs by the inverse share of the known wordings that have it, so
    a notice's match does not depend on the other notices.  ``covered`` grows
    with the length of the wording and with the cosine.
    """
    spark = notices.sparkSession
    wordings = known_wordings()
    templates = spark.createDataFrame([(k, *row) for k, row in enumerate(wordings)], "key long, license string, notice string")
    known_terms = kept(_terms(templates), "licence-terms")
    unknown = math.log(len(wordings) + 1) + 1
    idf = known_terms.groupBy("word").agg((F.log((len(wordings) + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    weighted = known_terms.join(idf, "word").select("key", "word", "idf", (F.col("tf") * F.col("idf")).alias("weight"))
    lengths = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    known = weighted.join(lengths, "key").groupBy("word", "idf").agg(
        F.collect_list(F.struct(F.col("key").alias("template"), (F.col("weight") / F.col("length")).alias("share"))).alias("uses")
    )
    known = F.broadcast(kept(known, "licence-words"))  # the words of the known wordings
    named = F.broadcast(kept(templates.join(lengths, "key").select(F.col("key").alias("template"), "license", "length"), "licence-names"))

    notices = notices.select("notice").distinct().withColumn("key", F.xxhash64("notice"))
    terms = _terms(notices).join(known, "word", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(unknown)))
    terms = kept(terms.select("key", "weight", "uses"), "notice-weights")
    norms = terms.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    dots = terms.select("key", "weight", F.explode("uses").alias("use")).groupBy("key", "use.template").agg(
        F.sum(F.col("weight") * F.col("use.share")).alias("dot")
    )
    cosine = F.round(F.col("dot") / F.col("norm"), 9)
    best = (
        dots.join(norms, "key").join(named, "template").select("key", "license", "length", cosine.alias("cosine"))
        .where(F.col("cosine") >= least_cosine)
        .groupBy("key").agg(F.min(F.struct(-F.col("cosine"), "license", "length")).alias("best"))
    )
    cosine = -F.col("best.col1")
    return notices.join(best, "key").select("notice", "best.license", cosine.alias("cosine"), F.round(cosine * F.col("best.length"), 6).alias("covered"))


def _passages() -> Column:
    """Lines, sentences, paragraphs, runs of paragraphs and the whole of ``text``, as far as they speak of a licence."""

    def of(paragraphs: Column) -> Column:
        first = F.filter(F.transform(paragraphs, lambda p, k: F.when(p.rlike(LEGAL_WORDS), k + 1)), lambda k: k.isNotNull())
        runs = F.flatten(F.transform(first, lambda k: F.array(*[F.array_join(F.slice(paragraphs, k, n), "\n\n") for n in PARAGRAPHS])))
        sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, SENTENCE_END)))
        return F.concat(paragraphs, sentences, runs)

    parts = F.get(F.transform(F.array(F.split("text", PARAGRAPH_END)), of), F.lit(0))
    passages = F.concat(F.split("text", rf"\n|{SENTENCE_END}"), parts, F.array("text"))
    return F.array_distinct(F.transform(F.filter(passages, lambda s: s.rlike(LEGAL_WORDS)), F.trim))


def file_licenses(files: DataFrame, id_column: str = "doc_id", least_cosine: float = 0.7) -> DataFrame:
    """``id_column, path, license, cosine, inherited_from`` for every row of ``path, text``.

    The licence is that of the file's SPDX tag; else of the passage that covers
    most of a known wording; else that of the nearest folder above it with a
    licence file (``LICENSE``, ``COPYING`` and the like), named in
    ``inherited_from``; else null.  Of a folder's licence files the one that
    covers most counts, ties by cosine and name.  Null or empty texts have no
    notice; a null path has no folder; repeated rows are repeated.
    """
    rows = files.select(F.col(id_column).alias("id"), F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    legal = rows.where(F.col("text").rlike(LEGAL_WORDS)).distinct()
    tagged = legal.select("id", "path", F.regexp_extract("text", SPDX_TAG, 1).alias("license")).where("license != ''")
    said = kept(legal.select("id", "path", F.explode(_passages()).alias("notice")).distinct(), "notices")
    matched = broadcast_if_small(kept(matched_notices(said, least_cosine), "matched-notices"), 100_000)
    found = said.join(matched, "notice").select("id", "path", "license", "cosine", "covered").unionByName(
        tagged.withColumns({"cosine": F.lit(1.0), "covered": F.lit(math.inf)})
    )
    own = found.groupBy("id", "path").agg(F.min(F.struct(-F.col("covered"), -F.col("cosine"), "license")).alias("best"))
    own = kept(own.select("id", "path", "best.license", (-F.col("best.col2")).alias("cosine"), (-F.col("best.col1")).alias("covered")), "own-licences")

    name, folder = F.substring_index("path", "/", -1), F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct(-F.col("covered"), -F.col("cosine"), "license")).alias("best"))
    folders = broadcast_if_small(kept(folders.select("above", "best.license"), "licensed-folders"))
    below = files.select(F.regexp_replace(F.col("path").cast("string"), "/?[^/]*$", "").alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        below.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
        .groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "license")).alias("nearest"))
    )
    nearest = broadcast_if_small(kept(nearest.select("folder", "nearest.above", "nearest.license"), "inherited-licences"))
    left, mine, from_above = rows.select("id", "path", folder.alias("folder")).alias("f"), own.alias("o"), nearest.alias("n")
    same = F.col("f.id").eqNullSafe(F.col("o.id")) & F.col("f.path").eqNullSafe(F.col("o.path"))
    return left.join(mine, same, "left").join(from_above, F.col("f.folder") == F.col("n.folder"), "left").select(
        F.col("f.id").alias(id_column), "f.path", F.coalesce("o.license", "n.license").alias("license"), "cosine",
        F.when(F.col("o.license").isNull(), F.col("n.above")).alias("inherited_from"),
    )
