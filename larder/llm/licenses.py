"""Finding licence notices in documents by MinHash and exact containment.

Notices are compared as sets of five-word shingles. Documents are read in
overlapping windows that are twice as long as the notices of a size class, so
each notice lies whole in some window. Bands of MinHash values retrieve the
notices that a window may hold; the exact share of the notice's shingles found
there decides. Notices of fewer than five words must occur word for word, and
``SPDX-License-Identifier`` tags are read as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_position, hash_at, word_hashes
from larder.sources.files import read_table

SHINGLE = 5
CONTAINMENT = 0.75
# One value per band. A window that holds 75% of a notice has a Jaccard similarity of 0.17 or more with it,
# so that at least one of 40 bands agrees with a probability above 99.9%.
BANDS = 40

# Usual licence notices, by SPDX identifier.
_SINGLE = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version 3 "
                         "of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely, subject to the following restrictions"),
    ("PostgreSQL", "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, "
                   "without fee, and without a written agreement is hereby granted"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MPL-1.0", "The contents of this file are subject to the Mozilla Public License Version 1.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "subject to the Boost Software License, Version 1.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("EUPL-1.1", "Licensed under the EUPL, Version 1.1"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("ODbL-1.0", "This database is made available under the Open Database License"),
    ("MS-PL", "This license governs use of the accompanying software. If you use the software, you accept this license."),
    ("Artistic-2.0", "you can redistribute it and/or modify it under the terms of the Artistic License 2.0"),
)

_MIT = next(text for name, text in _SINGLE if name == "MIT" and text.startswith("Permission"))
_BSD = next(text for name, text in _SINGLE if name == "BSD")
_AS_IS = "The software is provided \"as is\", without warranty of any kind"
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
# Licences whose texts begin alike.
_LONG = (
    ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
            f"included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("MIT-0", f"{_MIT}. {_AS_IS}"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
)

_NAMED = tuple((name, f"{verb} under the {title}") for verb in ("Licensed", "Released", "Distributed") for name, title in (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-2.0", "Mozilla Public License 2.0"), ("EPL-1.0", "Eclipse Public License 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("CC0-1.0", "CC0 1.0 Universal License")))

_ECLIPSE = tuple(
    (f"EPL-{version}", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                       f"License{spelled}{version}")
    for version in ("1.0", "2.0") for spelled in (" ", " v", " v. ", ", Version "))


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """Notices of each version of the GNU licences, with and without later versions."""
    for name, title, version in (
        ("GPL", "General", "1.0"), ("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("LGPL", "Library General", "2.0"),
        ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"), ("AGPL", "Affero General", "3.0"),
    ):
        title, only, later = f"GNU {title} Public License", f"{name}-{version}", f"{name}-{version}-or-later"
        free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {title}"
        for spelled in dict.fromkeys((version.removesuffix(".0"), version)):
            yield later, (f"{free} as published by the Free Software Foundation, either version {spelled} of the License, or (at "
                          "your option) any later version.")
            yield only, f"{free} as published by the Free Software Foundation, version {spelled} of the License."
            yield only, f"{free} version {spelled} as published by the Free Software Foundation."
            for written in (f"version {spelled}", f"v{spelled}"):
                yield only, f"licensed under the {title}, {written}"
                yield later, f"licensed under the {title}, {written} or later"
                yield later, f"licensed under the {title}, {written} or any later version"
                yield later, f"licensed under the {title}, {written} or (at your option) any later version"
    for version in ("1.1", "1.2", "1.3"):
        text = ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
                f"Documentation License, Version {version}")
        yield f"GFDL-{version}", text
        yield f"GFDL-{version}-or-later", f"{text} or any later version published by the Free Software Foundation"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    """Notices of each kind and version of the Creative Commons licences."""
    for kind, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for version, region in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."
            for article in ("a", "the"):
                yield f"CC-{kind}-{version}", f"licensed under {article} Creative Commons {title} {version} {region} License."


NOTICES = tuple(dict.fromkeys((*_SINGLE, *_LONG, *_NAMED, *_ECLIPSE, *_gnu_notices(), *_creative_commons_notices())))

TAG = "SPDX License Identifier"
# Each tag, with the rest of its line.
TAG_LINE = r"(?i)(?<![\p{L}\p{N}])" + r"[^\p{L}\p{N}]+".join(TAG.split()) + r"(?![\p{L}\p{N}])(?=([^\r\n]*))"
_IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
# The licences of an expression such as "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)", one per match.
TAGGED = (rf"""(?:^["'\s]*:[\s("']*|(?!^)\G[\s)]+(?:AND|OR)[\s(]+)({_IDENTIFIER})(?:\s+WITH\s+{_IDENTIFIER})?""")
NO_LICENSE = ("NONE", "NOASSERTION")


def _shingles(words: str) -> Column:
    """Distinct hashes of the array's five-word shingles."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    return F.array_distinct(F.transform(starts, lambda at: hash_at(F.col(words), at, range(SHINGLE))))


def _bands(shingles: str) -> Column:
    """Each band's number and smallest hash, as one value."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(F.col(shingles), lambda s: F.xxhash64(s, band)))))


def _notice_words(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, notice_text string")
    return table.withColumn("words", word_hashes(F.col("notice_text")))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Shingles, size class and bands of each notice of at least five words."""
    table = _notice_words(spark, notices).where(F.size("words") >= SHINGLE)
    table = table.withColumn("notice_shingles", _shingles("words"))
    size = F.pow(F.lit(2), F.ceil(F.log2(F.size("words") - (SHINGLE - 1)))).cast("int")
    return table.select("notice", "license", "notice_shingles", size.alias("reach"), _bands("notice_shingles").alias("bands"))


def _short_matches(texts: DataFrame, notices: tuple[tuple[str, str], ...]) -> DataFrame | None:
    """Where notices of one to four words stand in ``texts``: ``id, license, containment, begin``."""
    short = _notice_words(texts.sparkSession, notices).where(F.size("words").between(1, SHINGLE - 1))
    sizes = [r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect()]
    if not sizes:
        return None
    # Places behind the end count as no word, so a shorter sequence there has the hash that it has elsewhere.
    short = short.select("license", hash_at(F.col("words"), F.lit(0), range(SHINGLE - 1)).alias("sequence"))
    places = by_position(texts, "words", 1).select("id", F.col("at").alias("begin"), F.explode(F.array(*[
        hash_at(F.col("words"), F.col("at"), range(n)) for n in sizes])).alias("sequence"))
    return places.join(F.broadcast(short), "sequence").select("id", "license", F.lit(1.0).alias("containment"), "begin")


def _tagged_licenses(texts: DataFrame, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Licences in SPDX tags of ``texts`` (columns ``id, content``): ``id, license, containment, begin``."""
    # Identifiers don't depend on case, and some have an older form.
    names = {}
    for name in dict.fromkeys(license for license, _ in notices):
        names |= {name.lower(): name, f"{name}-only".lower(): name, name.lower().replace("-or-later", "+"): name}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair]) if names else F.lit(None).cast("map<string,string>")
    found = texts.where(F.col("content").rlike(TAG_LINE)).select(
        "id", F.regexp_extract_all("content", F.lit(TAG_LINE), F.lit(1)).alias("line"), word_hashes(F.col("content")).alias("words"))
    tag = hash_at(word_hashes(F.lit(TAG)), F.lit(0), range(3))
    begins = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: hash_at(F.col("words"), at, range(3)) == tag)
    found = found.select("id", F.inline(F.arrays_zip("line", begins.alias("begin"))))
    found = found.select("id", "begin", F.explode(F.regexp_extract_all("line", F.lit(TAGGED), F.lit(1))).alias("name"))
    return found.where(~F.upper("name").isin(*NO_LICENSE)).select(
        "id", F.coalesce(known[F.lower("name")], "name").alias("license"), F.lit(1.0).alias("containment"), "begin")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Licences named in each document: ``id_col, license, containment, first_word``.

    ``containment`` is the largest share of a notice's shingles found in one
    window, at least 0.75; ``first_word`` is where, counted from 0, the first
    such window begins. Notices of fewer than five words and SPDX tags count
    from their own first word, and tags name any licence, listed or not.
    Documents without a notice, and null and empty texts, have no row; repeated
    rows give one.
    """
    # The table has a row per notice given in the call, so it and what follows from it are small at any data size.
    table = notice_table(docs.sparkSession, notices)
    known = table.select(F.explode("notice_shingles").alias("shingle"), "reach").distinct()
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    places = by_position(texts, "words", SHINGLE)
    places = places.withColumn("shingle", hash_at(F.col("words"), F.col("at"), range(SHINGLE)))
    # A window without any shingle of a notice contains none of it.
    places = places.join(F.broadcast(known), "shingle")
    step = F.floor(F.col("at") / F.col("reach")).cast("int")
    places = places.withColumn("step", F.explode(F.when(step > 0, F.array(step, step - 1)).otherwise(F.array(step))))
    begin = F.col("step") * F.col("reach")
    windows = places.select("id", "reach", begin.alias("begin"), F.slice(
        "words", begin + 1, 2 * F.col("reach") + SHINGLE - 1).alias("window"))
    windows = windows.dropDuplicates(["id", "reach", "begin", "window"]).withColumn("shingles", _shingles("window"))

    banded = windows.withColumn("band", F.explode(_bands("shingles")))
    retrieved = banded.join(F.broadcast(table.withColumn("band", F.explode("bands")).drop("bands")), ["band", "reach"])
    retrieved = retrieved.withColumn("shared", F.array_intersect("notice_shingles", "shingles"))
    found = retrieved.withColumn("containment", F.size("shared") / F.size("notice_shingles"))
    found = found.where(F.col("containment") >= CONTAINMENT)
    # Notices that differ in a version number resemble each other: one whose words all belong to a fuller match goes,
    # and so does one of which the same words are a smaller share.
    # A document has at most as many different matches as the notices have parts, whatever its length.
    found = found.groupBy("id", "license", "shared").agg(F.max("containment").alias("containment"), F.min("begin").alias("begin"))
    matches = found.groupBy("id").agg(F.collect_set(F.struct("license", "containment", "begin", "shared")).alias("all"))
    fullest = F.filter("all", lambda a: ~F.exists("all", lambda b: (
        (F.size(b["shared"]) > F.size(a["shared"]))
        | (F.size(b["shared"]) == F.size(a["shared"])) & (b["containment"] > a["containment"])
    ) & (F.size(F.array_except(a["shared"], b["shared"])) == 0)))
    matches = matches.select("id", F.inline(fullest)).select("id", "license", "containment", "begin")
    matches = matches.unionByName(_tagged_licenses(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")), notices))
    short = _short_matches(texts, notices)
    if short is not None:
        matches = matches.unionByName(short)
    return matches.groupBy("id", "license").agg(
        F.max("containment").alias("containment"), F.min("begin").alias("first_word")
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
