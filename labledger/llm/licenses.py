"""Licences of files by the likeness of their notices to known ones, inherited down the folders.

The lines and the paragraphs of a file that may be a notice are compared with licence
templates by the cosine of their TF-IDF vectors; SPDX tags count by their identifier.  A licence file, known by its name or by being a
notice throughout, also covers the folder it lies in: files without a notice of their
own take the licence of the nearest folder above them that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import cut_lineage, table
from labledger.llm.urls import host_of, path_of

#: Usual notices, headers and titles of common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "You may not use this file except in compliance with the License",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at",
                   "Apache License", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "This program is free software: you can redistribute it under the GNU General Public License version 3",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                "GNU General Public License Version 3, 29 June 2007"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
                "GNU General Public License Version 2, June 1991"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",
                     "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
LIKENESS = 0.8
#: Words that a line needs one of to be compared.
HINT = r"(?i)licen[sc]|redistribut|permission is hereby|creative commons|free software|\bcc by"
#: The identifier or expression of an SPDX tag.
TAG = r"SPDX-License-Identifier:\s*([\w.+-]+(?: (?:AND|OR|WITH) [\w.+-]+)*)"
#: What begins a comment line, and a run of such lines.
_MARK = r"[ \t]*(?:/?\*+/?|//+|#+|--+|;+|<!--)"
_COMMENT = rf"(?m)(?:^{_MARK}[^\n]*+(?:\n|$))++"
FILE_NAMES = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)[^/]*$"


def terms(text: Column) -> Column:
    """Lower-case terms of a notice: runs of letters, digits, and dots or hyphens inside them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _vectors(notices: DataFrame, weights: DataFrame) -> DataFrame:
    """Rows (digest, term, weight) scaled to length one, from distinct rows (digest, notice)."""
    counted = notices.select("digest", F.explode(terms(F.col("notice"))).alias("term")).groupBy("digest", "term").count()
    weighted = (counted.join(weights, "term", "left")
                .withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(1.0))))
    norms = weighted.groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighted.join(norms, "digest").select("digest", "term", (F.col("weight") / F.col("norm")).alias("weight"))


def recognise(notices: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """Rows (digest, license, likeness) of the notices that are like a template, from distinct rows (digest, notice).

    Terms weigh by how few templates hold them.  Of equal likeness the first licence
    in the alphabet counts.
    """
    spark = notices.sparkSession
    known = spark.createDataFrame([(k, t) for k, texts in templates.items() for t in texts], "license string, notice string")
    held = known.select("notice", F.explode(F.array_distinct(terms(F.col("notice")))).alias("term"))
    weights = F.broadcast(held.groupBy("term").agg((F.log(known.count() / F.count("*")) + 1).alias("idf")))
    # Templates are a constant of this module, so their vectors fit every executor.
    known = known.withColumn("digest", F.md5("notice"))
    wanted = F.broadcast(_vectors(known, weights).toDF("template", "term", "wanted")
                         .join(known.select(F.col("digest").alias("template"), "license"), "template"))
    tagged = notices.select("digest", F.regexp_extract("notice", TAG, 1).alias("license"), F.lit(1.0).alias("likeness")).where("license != ''")
    return (_vectors(notices, weights).join(wanted, "term").groupBy("digest", "template", "license")
            .agg(F.sum(F.col("weight") * F.col("wanted")).alias("likeness")).where(F.col("likeness") >= LIKENESS)
            .select("digest", "license", "likeness").union(tagged)
            .groupBy("digest").agg(F.max("likeness").alias("likeness"), F.min_by("license", F.struct(-F.col("likeness"), "license")).alias("license")))


def paragraphs(text: Column) -> Column:
    """Paragraphs of a text and of its comments, each on one line without comment marks."""
    runs = F.concat(F.array(text), F.regexp_extract_all(text, F.lit(_COMMENT), F.lit(0)))
    parts = F.flatten(F.transform(runs, lambda r: F.split(F.regexp_replace(r, rf"(?m)^{_MARK}", ""), r"\n\s*\n")))
    return F.transform(parts, lambda x: F.trim(F.regexp_replace(x, r"\s+", " ")))


def folders(path: Column) -> Column:
    """Every folder above a path, nearest first; the root is empty."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, 1, F.size(parts) - i), "/"))


def scan_licenses(files: DataFrame, *, key: str, path: str, text: str) -> DataFrame:
    """Rows (key, license, likeness, origin), one for each row of ``files``.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for one of a folder
    above it, and null without either.  Of several notices in a file the likest
    counts.  Null texts have no notice, and null paths inherit none.
    """
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(HINT))
    held = F.when(F.col(text).rlike(HINT), F.array_distinct(F.concat(
        F.transform(lines, F.trim), F.filter(paragraphs(F.col(text)), lambda x: x.rlike(HINT))))).otherwise(F.array().cast("array<string>"))
    # Files without notices or a path match nothing, so they are dealt out by their keys.
    nothing = F.concat(F.lit("\n"), F.pmod(F.xxhash64("key"), F.lit(1024)).cast("string"))
    read = cut_lineage(files.select(F.col(key).alias("key"), F.col(path).alias("path"), held.alias("notices"), F.length(F.trim(text)).alias("chars"))
                       .withColumns({"held": F.when(F.size("notices") > 0, F.md5(F.array_join("notices", "\n"))).otherwise(nothing),
                                     "within": F.coalesce(folders(F.col("path"))[0], nothing)}))
    # From here on digests stand for notices and for lists of them.
    notice = F.explode("notices").alias("notice")
    notices = read.select(notice).select(F.md5("notice").alias("digest"), "notice").dropDuplicates(["digest"])
    found = cut_lineage(recognise(notices))
    best = F.max_by(F.struct("license", "likeness"), F.struct("likeness", "license"))
    own = (read.select("held", notice).select("held", F.md5("notice").alias("digest")).distinct()
           .join(found, "digest").groupBy("held").agg(best.alias("own")).repartition("held", "own"))
    covering = (read.where("path is not null").select("path", "chars", notice)
                .where(F.col("path").rlike(FILE_NAMES) | (2 * F.length("notice") > F.col("chars")))
                .select("path", F.md5("notice").alias("digest")).join(found, "digest"))
    by_folder = cut_lineage(covering.groupBy(folders(F.col("path"))[0].alias("folder")).agg(best.alias("from_folder")))
    # Each distinct folder looks upwards once, whatever the number of files in it.
    inside = read.select(folders(F.col("path"))[0].alias("inside")).where("inside is not null").distinct()
    above = inside.select("inside", F.posexplode(F.concat(F.array("inside"), F.when(F.col("inside") != "", folders(F.col("inside")))
                                                          .otherwise(F.array().cast("array<string>")))).alias("steps", "folder"))
    nearest = (above.join(by_folder, "folder").groupBy("inside").agg(F.min_by("from_folder", "steps").alias("inherited"))
               .repartition("inside", "inherited"))
    joined = (read.drop("notices").join(own, "held", "left")
              .join(nearest, F.col("within") == F.col("inside"), "left"))
    chosen = F.coalesce("own", "inherited")
    return joined.select(F.col("key").alias(key), chosen.license.alias("license"), chosen.likeness.alias("likeness"),
                         F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited").alias("origin"))


def page_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every page; its URL is the path, and each element of its HTML a line."""
    pages = table(spark, folder, "pages")
    path = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    lines = F.regexp_replace("html", r"<[^>]*>", "\n")
    return scan_licenses(pages.select("page_id", path.alias("path"), F.when(F.col("html").rlike(HINT), lines).alias("text")),
                         key="page_id", path="path", text="text")


def text_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every page and document, by ``page_id`` or ``doc_id``; documents have no path and inherit nothing."""
    docs = table(spark, folder, "documents").select("doc_id", F.lit(None).cast("string").alias("path"), "text")
    return page_licenses(spark, folder).unionByName(scan_licenses(docs, key="doc_id", path="path", text="text"), allowMissingColumns=True)
