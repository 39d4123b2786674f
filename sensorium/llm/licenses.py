"""Licences of files: from their own notices, or from the nearest directory above
them that has a licence file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.tables import stored, text_or_empty

# Usual notices and openings of common licences, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1", "The Apache Software License, Version 1.1"],
    "BSD-3-Clause": ["licensed under the BSD 3-Clause License", "BSD 3-Clause License", "Neither the name of the copyright holder nor the names of its contributors may be used"],
    "BSD-2-Clause": ["licensed under the BSD 2-Clause License", "BSD 2-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "ISC": ["ISC License", "Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
MIN_COSINE = 0.6
# The longer licence has all the words of the shorter one, and a clause more.
LONGER = {"BSD-2-Clause": "BSD-3-Clause"}
# Words that tell licences of one family apart.
VARIANT = r"(?i)affero|lesser|non-?commercial|no-?deriv|share-?alike|(?<=(?:by|nc)[ -])(?:nc|nd|sa)\b"
SHORT_NAMES = {"non-?commercial": "nc", "no-?deriv": "nd", "share-?alike": "sa"}
VERSION = r"(?i)(?<![\w.])v?([0-9](?:\.[0-9])?)(?!\w|\.[0-9])"
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[sc]e|copying|unlicense)[^/]*$"
MARK = r"(?i)licen[sc]|copyright|public domain|hereby granted|redistribution and use|neither the name"
# A line with one of the marks, and up to two lines after it. Only the marked line
# is used up, so a marked line just below it begins a notice of its own.
NOTICE = r"(?im)^(?=.*(?:licen[sc]|copyright|public domain|hereby granted|redistribution and use|neither the name))(?=(.*(?:\n.*){0,2})).*"
# Up to three words before one about a licence, and seven after it: a notice inside
# a paragraph.
PHRASE = r"(?i)(?<!\S)(?:\S++\s++){0,3}?[^\s\w]*+(?:sub|re)?licen[sc]\S*+(?:\s++\S++){0,7}"
WORD = r"[a-z0-9]++(?:\.[0-9]++)*+"


def _notices(text: Column) -> Column:
    """Marked lines, alone and with the lines after them, and phrases within lines."""
    found = F.when(text.rlike(MARK), F.regexp_extract_all(F.lower(text), F.lit(NOTICE), F.lit(1))).otherwise(F.array().cast("array<string>"))
    phrases = F.when(text.rlike(MARK), F.regexp_extract_all(F.lower(text), F.lit(PHRASE), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.flatten(F.transform(found, lambda n: F.array(n, F.substring_index(n, "\n", 1)))), phrases))


def _variants(text: Column) -> Column:
    words = reduce(lambda t, n: F.regexp_replace(t, n[0], n[1]), SHORT_NAMES.items(), F.array_join(F.regexp_extract_all(F.lower(text), F.lit(VARIANT), F.lit(0)), " "))
    return F.array_sort(F.array_distinct(F.split(words, " ")))


def _versions(text: Column) -> Column:
    """Version numbers in a text, without a final `.0`."""
    return F.transform(F.regexp_extract_all(text, F.lit(VERSION), F.lit(1)), lambda v: F.regexp_replace(v, r"\.0$", ""))


def _agree(notice: Column, template: Column) -> Column:
    """Both name the same variant, and the notice no other version instead."""
    ours, theirs = _versions(notice), _versions(template)
    return (_variants(notice) == _variants(template)) & ((F.size(ours) == 0) | (F.size(F.array_except(theirs, ours)) == 0))


def _word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    words = texts.select(*keys, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count("*").alias("n"))


def match_notices(notices: DataFrame) -> DataFrame:
    """(notice, license, cosine) for notices (notice id, text) that are like a
    template: the one with the largest cosine of TF-IDF vectors, from
    `MIN_COSINE` on, if its version and variant agree. Words are weighted by how
    rare they are in all notices."""
    spark = notices.sparkSession
    templates = spark.createDataFrame([(name, k, text) for name, texts in TEMPLATES.items() for k, text in
                                       enumerate([*texts, f"SPDX-License-Identifier: {name}"])], "license string, variant int, text string")
    ours, known = stored(_word_counts(notices, "notice"), "license_words"), _word_counts(templates, "license", "variant")
    total = ours.agg(F.count_distinct("notice")).first()[0]
    rarity = (ours.select("word").unionByName(known.select("word")).groupBy("word").agg(F.count("*").alias("texts"))
              .select("word", (F.log((total + 1) / F.col("texts")) + 5).alias("idf")))

    def unit_vectors(counts: DataFrame, *keys: str) -> DataFrame:
        weighted = counts.join(rarity, "word").withColumn("w", F.col("n") * F.col("idf"))
        lengths = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
        return weighted.join(lengths, [*keys]).select(*keys, "word", (F.col("w") / F.col("length")).alias("w"))

    theirs = stored(unit_vectors(known, "license", "variant").withColumnRenamed("w", "v"), "license_templates")
    cosines = (unit_vectors(ours, "notice").join(theirs, "word").groupBy("notice", "license", "variant")
               .agg(F.sum(F.col("w") * F.col("v")).alias("cosine")).where(F.col("cosine") >= MIN_COSINE))
    cosines = (cosines.join(notices, "notice").join(F.broadcast(templates.withColumnRenamed("text", "template")), ["license", "variant"])
               .where(_agree(F.col("text"), F.col("template"))))
    best = F.max(F.struct(F.round("cosine", 9).alias("cosine"), "license")).alias("best")
    return cosines.groupBy("notice").agg(best).select("notice", "best.license", "best.cosine")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """(path, license, cosine, license_path) for every path of `files`.

    A file's own notices come first, over its whole text; the closest to a
    template decides. Other files take the licence of the nearest directory above
    them, their own included, that holds a licence file, whose path is given.
    Files without either have nulls. Rows that share a path are one file; null
    texts are empty and null paths are one file without a directory.
    """
    df = files.select(F.col(path).alias("path"), text_or_empty(text).alias("text"))
    found = stored(df.select("path", F.explode(_notices(F.col("text"))).alias("text")).select("path", F.md5("text").alias("notice"), "text"),
                   "license_notices")
    matched = match_notices(found.select("notice", "text").distinct())
    best = F.max(F.struct("cosine", "license")).alias("best")
    # Few licences can be named, so the set of a file's is small.
    own = found.join(matched, "notice").groupBy("path").agg(best, F.collect_set("license").alias("named"))
    name = F.col("best.license")
    for short, long in LONGER.items():
        name = F.when((F.col("best.license") == short) & F.array_contains("named", long), long).otherwise(name)
    own = stored(own.select("path", name.alias("license"), "best.cosine"), "license_of_files")

    given = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(
        F.max(F.struct("cosine", "license", "path")).alias("given"))
    # Each directory's own chain of parents is joined, not each file's.
    paths = df.select("path").distinct().withColumn("directory", F.coalesce(_directory(F.col("path")), F.lit("")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (paths.where("path is not null").select("directory").distinct().withColumn("above", F.explode(F.array_distinct(above)))
                 .join(given, "above").groupBy("directory").agg(F.max_by("given", F.length("above")).alias("given")))
    return (paths.join(own, paths["path"].eqNullSafe(own["path"]), "left").drop(own["path"]).join(inherited, "directory", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("license_path")))
