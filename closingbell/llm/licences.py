"""Licence scan of a file tree: TF-IDF cosine to notices and licence texts, then inheritance by directory.

Every line, pair of lines, paragraph and comment of a file is a possible licence notice, and so is a licence
file as a whole. Its sparse TF-IDF vector is compared with those of the templates; the best match above the
threshold names the licence. A file without a notice of its own takes the licence of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.common import stored

_TEXTS = {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Notices by which works commonly declare their licence, under their SPDX identifiers.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-3.0-only", "This program is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-or-later", _GNU.format("General Public License", "3")),
    ("GPL-2.0-or-later", _GNU.format("General Public License", "2")),
    ("LGPL-3.0-or-later", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-2.1-or-later", _GNU.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0-or-later", _GNU.format("Affero General Public License", "3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
# The Affero licence is the GPL's text but for its name and one section; without it, its files would pass for GPL.
TEMPLATES = [*NOTICES, *_TEXTS.items(),
             ("AGPL-3.0-only", re.sub("(?i)general public", "Affero General Public", _TEXTS["GPL-3.0-only"]))]
THRESHOLD = 0.7
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
# A term is letters and digits, joined by single dots or hyphens. All else stands between terms.
# Every match begins with the same class, so that the search passes over letters quickly.
_BETWEEN = r"[^a-z0-9](?:[^a-z0-9]+|(?<![.-])|(?<=^[.-])|$)"


def _terms(text):
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _passages(text: Column) -> Column:
    """The parts of a text that may be a notice: lines, pairs of lines, paragraphs and comments."""
    text = F.regexp_replace(text, r"\r\n?", "\n")
    lines = F.split(text, "\n")
    pairs = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), lambda a, b: F.concat_ws(" ", a, b))
    paragraphs = F.split(text, r"\n[^A-Za-z0-9]*\n")
    # Lines that each begin with a comment mark become one; other comments last until their closing mark.
    marked = F.split(F.regexp_replace(text, r"\n[ \t]*(?:[#*;%!]+|//+|--+)", " "), "\n")
    closed = F.split(text, r"\*/|-->|\"\"\"")
    return F.array_distinct(F.concat(lines, pairs, paragraphs, marked, closed))


def _weights(templates: list[tuple[str, str]], frequencies: DataFrame, files: int) -> list[dict[str, float]]:
    """The unit TF-IDF vector of every template."""
    counts = [Counter(t for t in re.split(_BETWEEN, notice.lower()) if t) for _, notice in templates]
    known = {r["term"]: r["files"] for r in
             frequencies.filter(F.col("term").isin(sorted(set().union(*counts)))).collect()}
    vectors = []
    for terms in counts:
        raw = {t: n * math.log((files + 2.0) / (known.get(t, 0) + 1.0)) for t, n in terms.items()}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        vectors.append({t: w / norm for t, w in raw.items()})
    return vectors


def _may_match(terms: Column, vectors: list[dict[str, float]], threshold: float) -> Column:
    """False only for sets of terms that cannot reach the threshold with any template.

    The similarity is at most the length of the part of the template's vector whose terms are present. So some
    of its heaviest terms must be there, and no fewer terms than the heaviest ones that reach the threshold.
    """
    anchors, enough = set(), F.lit(False)
    for vector in vectors:
        ranked = sorted(vector.items(), key=lambda x: (-x[1], x[0]))
        rest, reached, least = 1.0, 0.0, 0
        for term, weight in ranked:
            if math.sqrt(max(rest, 0.0)) >= threshold - 1e-9:
                anchors.add(term)
            if math.sqrt(reached) < threshold - 1e-9:
                least += 1
            rest, reached = rest - weight * weight, reached + weight * weight
        enough = enough | (F.size(F.array_intersect(terms, F.lit(sorted(vector)))) >= least)
    return F.arrays_overlap(terms, F.lit(sorted(anchors))) & enough


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every row of ``files`` (``path`` with ``/`` between parts, ``text``).

    Returns ``path``, ``licence`` (null if none applies), ``similarity`` of the notice, ``found_in``
    (``licence_file``, ``header`` or ``inherited``) and ``licence_path``, the file that holds the notice.
    Equal similarities go to the first licence by name. A null or empty text has no notice but can
    inherit; a null path neither gives nor inherits. Repeated rows are all reported.
    """
    spark = files.sparkSession
    rows = files.select(F.col("path").cast("string").alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    name, parents = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", r"/?[^/]*$", "")
    is_licence = F.rlike(name, F.lit(LICENCE_FILE))

    # How many files hold each term, of the templates or not: a common word beside a notice must weigh little.
    n = rows.count()
    known = stored(rows.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
                   .groupBy("term").agg(F.count(F.lit(1)).alias("files")), "licence-terms")
    weights = _weights(templates, known, n)
    vectors = spark.createDataFrame([(i, templates[i][0], t, w) for i, v in enumerate(weights) for t, w in v.items()],
                                    "template int, licence string, term string, weight double")
    possible = _may_match(F.col("terms"), weights, threshold)

    # Passages of equal terms are compared once. Most files have none that could match, and are not taken apart.
    near = stored(rows.withColumn("terms", F.array_distinct(_terms(F.col("text")))).filter(possible).drop("terms"), "licence-files")
    parts = near.select("path", F.explode(_passages(F.col("text"))).alias("passage"), F.lit(1).alias("part")).unionByName(
        near.filter(is_licence).select("path", F.col("text").alias("passage"), F.lit(0).alias("part")))
    passages = stored(parts.select("path", "part", _terms(F.col("passage")).alias("terms")).filter(possible)
                      .withColumn("passage", F.sha2(F.concat_ws(" ", "terms"), 256)), "licence-passages")
    # Stored, so that the join can split a term that very many passages share.
    counts = stored(passages.groupBy("passage").agg(F.first("terms").alias("terms"))
                    .select("passage", F.explode("terms").alias("term")).groupBy("passage", "term").count(), "licence-counts")
    idf = F.log((n + 2.0) / (F.col("files") + 1.0))
    terms = stored(counts.join(known, "term").select("passage", "term", (F.col("count") * idf).alias("w")), "licence-weights")
    lengths = terms.groupBy("passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    cosine = F.sum(F.col("w") * F.col("weight")).alias("dot")
    matches = (terms.join(F.broadcast(vectors), "term").groupBy("passage", "template", "licence").agg(cosine)
               .join(lengths, "passage").withColumn("similarity", F.col("dot") / F.col("norm"))
               .filter(F.col("similarity") >= threshold)
               .groupBy("passage").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "licence")).alias("m")))
    # What a licence file is as a whole goes before the other licences that its text names.
    found = stored(passages.select("path", "part", "passage").join(matches, "passage")
                   .groupBy("path").agg(F.min(F.struct("part", "m")).alias("best"))
                   .select("path", F.col("best.m.licence").alias("own"), (-F.col("best.m.s")).alias("own_similarity")), "licence-found")

    by_directory = stored(found.filter(is_licence).groupBy(parents.alias("directory")).agg(
        F.min(F.struct((-F.col("own_similarity")).alias("s"), "own", "path")).alias("d")), "licence-directories")
    # Directories, not files, look up their ancestors; files then join on their own directory.
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(
        i.alias("depth"), F.array_join(F.slice(steps, F.lit(1), i), "/").alias("ancestor")))
    directories = rows.filter("path is not null").select(parents.alias("directory")).distinct()
    nearest = stored(directories.select("directory", F.explode(ancestors).alias("a"))
                     .join(by_directory.withColumnRenamed("directory", "ancestor"), F.col("a.ancestor") == F.col("ancestor"))
                     .groupBy("directory").agg(F.max(F.struct("a.depth", "d")).alias("near"))
                     .select("directory", "near.d"), "licence-nearest")

    own = F.col("own").isNotNull()
    return (rows.select("path", parents.alias("directory")).join(found, "path", "left").join(nearest, "directory", "left")
            .select("path", F.coalesce("own", "d.own").alias("licence"),
                    F.coalesce("own_similarity", -F.col("d.s")).alias("similarity"),
                    F.when(own & is_licence, "licence_file").when(own, "header")
                    .when(F.col("d").isNotNull(), "inherited").alias("found_in"),
                    F.when(own, F.col("path")).otherwise(F.col("d.path")).alias("licence_path")))
