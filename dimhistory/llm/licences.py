"""Licence scans: notices in files, and licences inherited from folders.

Each line that could be a notice, each block of neighbouring lines around one (a header is often
wrapped), and each text as a whole becomes a sparse TF-IDF vector and is compared with licence
templates by cosine.  Whole texts are also compared with the complete licence texts.  A file's
own notice decides its licence.  A file that is a licence (its whole text is close to a notice
or to a complete licence) also covers its folder: files without a notice inherit from the
nearest folder above them that has such a file.

Everything is built from DataFrame functions.  A line can only reach the threshold if it has
one of a few heavy terms of a template (the rest of the template is too light on its own), so
one pattern over the texts leaves out all others without changing the result; every complete
licence has dozens of these terms.  Folders, not files, look for their ancestors, so a folder
with many files costs one search.

Defined results for odd input: NULL and empty texts have no notice but inherit; a file with a
NULL path has no folder; equal texts get equal notices; of several licence files in one folder
the closest to its template counts, then the first by name; several notices in one file give
the closest, then the longest; a complete licence counts before the notices quoted in it.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from functools import cache
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory.llm.columns import materialize

# Notices and opening paragraphs by SPDX licence identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the MIT License"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)
# Licences that begin like another one and add a clause of their own: where both are found, the longer one counts.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
# Licences that differ from another one's text by a name and some sentences.
VARIANTS = (
    (
        "CC-BY-NC-4.0",
        "CC-BY-4.0",
        ("Attribution 4.0", "Attribution-NonCommercial 4.0"),
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
        "Reproduce and Share the Licensed Material, in whole or in part, for NonCommercial purposes only; "
        "produce, reproduce, and Share Adapted Material for NonCommercial purposes only.",
    ),
    ("AGPL-3.0", "GPL-3.0", ("GNU General Public License", "GNU Affero General Public License"), "Remote Network Interaction"),
)
TERM = r"[a-z0-9]+"
LONGEST_BLOCK = 2 * max(len(re.findall(TERM, text.lower())) for _, text in TEMPLATES)  # terms
# Words that common prose has too ("mit" is German for "with"); looked for last.
COMMON = frozenset("a and any are as at be by can for from in is it may mit not of on or that the this to under with without you".split())


@cache
def licence_texts() -> tuple[tuple[str, str], ...]:
    """Complete licence texts by SPDX licence identifier."""
    folder = package_files("dimhistory.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    for licence, base, names, added in VARIANTS:
        texts[licence] = texts[base].replace(*names) + added
    return tuple(sorted(texts.items()))


class TemplateWeights:
    """TF-IDF weights of the templates, scaled to length 1; rarity is counted over the templates."""

    def __init__(self, templates=TEMPLATES):
        counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
        holders = Counter(term for c in counts for term in c)
        self.rarity = {t: 1 + math.log((1 + len(templates)) / (1 + n)) for t, n in holders.items()}
        self.unknown = 1 + math.log(1 + len(templates))  # rarity of a term that no template has
        self.rows = []
        self.by_template = []
        for k, ((licence, text), terms) in enumerate(zip(templates, counts)):
            weights = {t: (1 + math.log(n)) * self.rarity[t] for t, n in terms.items()}
            size = math.sqrt(sum(w * w for w in weights.values()))
            self.by_template.append({t: w / size for t, w in weights.items()})
            self.rows += [(k, licence, t, w / size) for t, w in weights.items()]

    def needed_terms(self, threshold: float) -> list[str]:
        """Terms of which a text must have one to reach ``threshold`` with any template.

        Without them the squared weights left in a template sum to less than the threshold's
        square, which bounds the cosine.  Any terms will do for that, so common words and
        numbers come last.
        """
        needed = set()
        for weights in self.by_template:
            left = 1.0
            for term in sorted(weights, key=lambda t: (t in COMMON or t.isdigit(), -weights[t], t)):
                if left < threshold**2:
                    break
                needed.add(term)
                left -= weights[term] ** 2
        return sorted(needed)


def _table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """A small fixed table made of one literal."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    kind = ", ".join(field.replace(" ", ": ") for field in schema.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{kind}>>")))


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda t: t != "")


def line_blocks(texts: DataFrame, pattern: str) -> DataFrame:
    """``(text_hash, unit, line)``: each line with the pattern, and each run of neighbouring lines
    with such a line and at most ``LONGEST_BLOCK`` terms.  Lines without terms do not count."""
    lines = texts.select("text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    lines = lines.withColumn("terms", F.size(_terms(F.col("line")))).where("terms > 0")
    in_text = Window.partitionBy("text_hash")
    lines = lines.withColumn("end", F.sum("terms").over(in_text.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
    lines = lines.withColumn("begin", F.col("end") - F.col("terms"))
    held = F.struct("line", "end", F.col("line").rlike(pattern).alias("hit"))
    lines = lines.select("text_hash", "place", "begin", F.collect_list(held).over(in_text.orderBy("begin").rangeBetween(0, LONGEST_BLOCK)).alias("next"))
    runs = F.transform(F.sequence(F.lit(1), F.size("next")), lambda n: F.slice("next", F.lit(1), n))
    fits = lambda run: F.exists(run, lambda x: x["hit"]) & ((F.size(run) == 1) | (F.element_at(run, -1)["end"] - F.col("begin") <= LONGEST_BLOCK))
    blocks = lines.select("text_hash", "place", F.posexplode(F.filter(runs, fits)).alias("size", "run"))
    unit = F.col("place").cast("bigint") * (LONGEST_BLOCK + 1) + F.col("size")
    return blocks.select("text_hash", unit.alias("unit"), F.array_join(F.transform("run", lambda x: x["line"]), "\n").alias("line"))


def close_units(units: DataFrame, weights: TemplateWeights, threshold: float) -> DataFrame:
    """``(text_hash, unit, licence, similarity, terms)`` of the units close to a template."""
    spark = units.sparkSession
    counts = units.select("text_hash", "unit", F.explode(_terms(F.col("line"))).alias("term")).groupBy("text_hash", "unit", "term").agg(F.count("*").alias("n"))
    rarity = F.broadcast(_table(spark, "term string, rarity double", sorted(weights.rarity.items())))
    weighted = counts.join(rarity, "term", "left").withColumn("weight", (1 + F.log("n")) * F.coalesce("rarity", F.lit(weights.unknown)))
    templates = _table(spark, "template int, licence string, term string, share double", weights.rows)
    templates = templates.groupBy("term").agg(F.collect_list(F.struct("template", "licence", "share")).alias("shares"))
    parts = weighted.join(F.broadcast(templates), "term", "left")
    size = parts.groupBy("text_hash", "unit").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"), F.sum("n").alias("terms"))
    dots = (
        parts.where("shares is not null")
        .select("text_hash", "unit", "weight", F.explode("shares").alias("s"))
        .groupBy("text_hash", "unit", "s.template", "s.licence")
        .agg(F.sum(F.col("weight") * F.col("s.share")).alias("dot"))
    )
    close = dots.join(size, ["text_hash", "unit"]).withColumn("similarity", F.col("dot") / F.col("size")).where(F.col("similarity") >= threshold)
    return close.select("text_hash", "unit", "licence", "similarity", "terms")


def notices(texts: DataFrame, threshold: float = 0.78) -> DataFrame:
    """``(text_hash, licence, similarity, is_licence_file)`` of each distinct text with a notice."""
    weights = TemplateWeights()
    pattern = r"(?i)(?<![a-z0-9])(?:" + "|".join(weights.needed_terms(threshold)) + r")(?![a-z0-9])"
    likely = texts.select("text").where(F.col("text").rlike(pattern)).select("text", F.xxhash64("text").alias("text_hash"))
    likely = materialize(texts.sparkSession, likely.dropDuplicates(["text_hash"]), "likely_notices")
    whole = likely.select("text_hash", F.lit(-1).cast("bigint").alias("unit"), F.col("text").alias("line"))
    noticed = close_units(line_blocks(likely, pattern).unionByName(whole), weights, threshold).withColumn("complete", F.lit(False))
    licences = close_units(whole, TemplateWeights(licence_texts()), threshold).withColumn("complete", F.lit(True))
    best = F.max(F.struct("complete", (~F.col("complete") & F.col("licence").isin(*EXTENDS)).alias("extends"), F.round("similarity", 9).alias("similarity"), "terms", "licence"))
    found = noticed.unionByName(licences).groupBy("text_hash").agg(best.alias("best"), F.max(F.col("unit") == -1).alias("is_licence_file"))
    return found.select("text_hash", "best.licence", "best.similarity", "is_licence_file")


def folder_licences(files: DataFrame) -> DataFrame:
    """``(folder, licence, licence_path)``: for each folder with files, the nearest licence file at or above it.

    ``files`` has ``path``, ``folder``, ``licence``, ``similarity`` and ``is_licence_file``.
    """
    licensed = files.where("is_licence_file and folder is not null").groupBy("folder", "path").agg(F.max("similarity").alias("similarity"), F.min("licence").alias("licence"))
    closest = F.min(F.struct((-F.col("similarity")).alias("rank"), "path", "licence"))
    licensed = licensed.groupBy("folder").agg(closest.alias("from")).withColumnRenamed("folder", "above")
    folders = files.where("folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, F.lit(1), k), "/").alias("above")))
    steps = folders.select("folder", F.explode(above).alias("a")).select("folder", "a.*").distinct()
    nearest = steps.join(licensed, "above").groupBy("folder").agg(F.max_by("from", "depth").alias("from"))
    return nearest.select("folder", F.col("from.licence").alias("licence"), F.col("from.path").alias("licence_path"))


def scan_licences(files: DataFrame, threshold: float = 0.78) -> DataFrame:
    """One row per row of ``files(path, text, ...)``, without the text, plus the columns
    ``licence`` (NULL if none), ``origin`` ("notice", "folder" or NULL), ``similarity`` of the
    notice and ``licence_path``, the file that the licence comes from."""
    results = ("licence", "origin", "similarity", "licence_path")
    others = [c for c in files.columns if c.lower() not in {"path", "text", *results}]
    rest = F.struct(F.lit(None).alias("_"), *others).alias("rest")  # kept apart, as their names may be those used here
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), F.lit(""))
    own = notices(files, threshold)
    marked = files.select("path", rest, folder.alias("folder"), F.xxhash64("text").alias("text_hash")).join(own, "text_hash", "left").drop("text_hash")
    marked = materialize(files.sparkSession, marked, "noticed_files")  # read for the files and for their folders
    inherited = folder_licences(marked).select("folder", F.col("licence").alias("above"), F.col("licence_path").alias("above_path"))
    joined = marked.join(inherited, "folder", "left")
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("above").isNotNull(), "folder")
    return joined.select(
        "path",
        *[F.col("rest")[c].alias(c) for c in others],
        F.coalesce("licence", "above").alias("licence"),
        origin.alias("origin"),
        "similarity",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("above_path")).alias("licence_path"),
    )
