"""License notices inside texts, in DataFrame functions only.

A license is known by several wordings: how texts usually name it, its source
header and telling passages of its full text.  Wordings and texts become hashes
of word pairs.  Texts are read in overlapping windows of ``WINDOW`` words, every
``STEP`` words, so any run of ``STEP + 1`` words lies wholly in one; longer
wordings are searched by runs of that length.  Each window has ``BANDS`` MinHash
values, one a band, and meets the wordings with an equal value.  A window that
holds a run of two word pairs, the shortest, is found with a chance of at least
``1 - (1 - 2/15)**64`` = 0.9999.  What is found is then checked exactly: the
share of the wording's word pairs near the window.

Two exact tests come before hashing and change no result: a text that holds
enough of a wording contains at least one of a few of its words, and a window
that shares anything with a wording holds one of its word pairs.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import read_rows

WINDOW = 16
STEP = 8
BANDS = 64
MIN_CONTAINMENT = 0.8
#: The wordings are sent to every task, so their number and length are bounded.
MAX_WORDINGS = 5000
MAX_PAIRS = 60

#: Wordings by license.  The first ones are how texts name a license, whatever
#: they say around it; the others are passages of source headers and full texts.
NOTICES = {
    "AGPL-3.0": [
        "under the GNU Affero General Public License", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "under the AGPL license", "SPDX-License-Identifier: AGPL-3.0"],
    "Apache-2.0": [
        "under the Apache License", "under the Apache 2.0 license", "Apache License Version 2.0, January 2004",
        "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": [
        "under the BSD license", "under a BSD-style license", "under the 3-clause BSD license",
        "under the 2-clause BSD license", "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"],
    "BSL-1.0": [
        "under the Boost Software License", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC-BY": [
        "under CC BY 4.0", "under a Creative Commons Attribution 4.0 International License",
        "under the Creative Commons Attribution License", "under a Creative Commons Attribution 3.0 License"],
    "CC-BY-NC": [
        "under CC BY-NC", "under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial License"],
    "CC-BY-SA": [
        "under CC BY-SA", "under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike License"],
    "CC0": [
        "public domain under CC0", "under CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
    "EPL-2.0": [
        "under the Eclipse Public License", "under the terms of the Eclipse Public License v. 2.0",
        "SPDX-License-Identifier: EPL-2.0"],
    "GPL-2.0": [
        "under the GNU General Public License, version 2", "under the GPLv2 license", "under the GPL version 2",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License"],
    "GPL-3.0": [
        "under the GNU General Public License, version 3", "under the GPLv3 license", "under the GPL version 3",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License"],
    "ISC": [
        "under the ISC license", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"],
    "LGPL": [
        "under the GNU Lesser General Public License", "under the LGPL license", "SPDX-License-Identifier: LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": [
        "under the MIT License", "under an MIT license", "under the terms of the MIT license", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files"],
    "MPL-2.0": [
        "under the Mozilla Public License", "subject to the terms of the Mozilla Public License",
        "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain", "under the Unlicense license"],
    "Zlib": [
        "under the zlib license", "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely"],
    "reserved": ["All rights reserved"],
}


def _pairs(text: Column) -> Column:
    """Hashes of neighbouring words; a word is a run of ASCII letters and digits."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    return F.when(F.size(words) > 1, F.zip_with(
        F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
        lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))


def _part(pairs: Column, begin: Column, end: Column) -> Column:
    """``pairs[begin:end]``; each item is fetched alone, since ``slice`` copies the whole array."""
    return F.transform(F.sequence(begin, F.least(end, F.size(pairs)) - 1), lambda i: F.get(pairs, i))


def _runs(pairs: Column, size: int, step: int) -> Column:
    """Overlapping runs of ``size`` word pairs as structs of start (from 0) and pairs."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(step))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), _part(pairs, i, i + size).alias("pairs")))


def _band_keys(pairs: Column) -> Column:
    """One key for each of ``BANDS`` hash functions: the smallest hash of the pairs under it."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(band, F.array_min(
        F.transform(pairs, lambda pair: F.xxhash64(pair, band)))))


def telling_words(wordings: list[str], min_containment: float) -> set[str]:
    """Few words, of which a text contains one if it holds enough of any wording.

    Only so many word pairs of a wording may be missing; of one pair more than
    that, at least one is there, and with it both its words.  Words that many
    wordings share come first, short ones last.
    """
    words = [re.findall("[a-z0-9]+", w.lower()) for w in wordings]
    shared = Counter(w for one in words for w in set(one))
    chosen: set[str] = set()
    value = lambda word: (len(word) > 4, word in chosen, shared[word], len(word), word)
    for one in sorted(words, key=len):
        pairs = sorted(set(zip(one, one[1:])), key=lambda pair: max(map(value, pair)), reverse=True)
        missing = math.floor(len(pairs) * (1 - min_containment) + 1e-9)
        chosen |= {max(pair, key=value) for pair in pairs[:missing + 1]}
    return chosen


def _contains_one(text: Column, words: set[str]) -> Column:
    """Whether the text in lower case, made once, contains any of the words."""
    return F.exists(F.array(F.lower(text)),
                    lambda low: reduce(or_, (F.contains(low, F.lit(w)) for w in sorted(words))))


def find_notices(docs: DataFrame, id_col: str, text_col: str = "text",
                 notices: dict[str, list[str]] | None = None,
                 min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row for each document and license found in it.

    Columns: ``id_col``, ``license``, ``containment`` (the best share of a
    wording's word pairs found together) and ``first_pair`` (where that stretch
    of text begins, in word pairs).  Null, empty and one-word texts hold no
    notice.  Rows that share an id are reported together.  Of licenses whose names
    begin alike, as GPL-2.0 and GPL-3.0, only the best at a place is reported.  A wording needs three
    words at least, and ``MAX_PAIRS`` + 1 at most; cut longer texts into passages.
    The work grows in proportion to the length of a text.
    """
    wordings = [(name, w) for name, all_of_it in (NOTICES if notices is None else notices).items()
                for w in all_of_it]
    if len(wordings) > MAX_WORDINGS:
        raise ValueError(f"{len(wordings)} wordings; at most {MAX_WORDINGS} can be searched at once")
    spark = docs.sparkSession
    wanted = spark.createDataFrame(wordings, "license string, notice string").select(
        "license", _pairs(F.col("notice")).alias("wanted"))
    keys = (wanted.select("license", "wanted", F.explode(_runs(F.col("wanted"), STEP, STEP)).alias("run"))
            .where((F.size("run.pairs") > 1) | (F.col("run.start") == 0))
            .select("license", "wanted", F.explode(_band_keys(F.col("run.pairs"))).alias("key")))
    found_keys = keys.collect()
    known = sorted({p for row in found_keys for p in row["wanted"]})
    if max((len(row["wanted"]) for row in found_keys), default=0) > MAX_PAIRS:
        raise ValueError(f"a wording has more than {MAX_PAIRS + 1} words")
    keys = spark.createDataFrame(found_keys, keys.schema)

    shares = lambda pairs: F.exists(pairs, lambda p: p.isin(known))
    telling = telling_words([w for _, w in wordings], min_containment)
    texts = (docs.where(_contains_one(F.col(text_col), telling)).select(
        F.col(id_col).alias("_id"), _pairs(F.col(text_col)).alias("pairs"))
             .where(shares(F.col("pairs"))))
    # Each window takes along only the words around it.
    begin = lambda start: F.greatest(start - MAX_PAIRS, F.lit(0))
    windows = texts.select("_id", F.explode(F.transform(
        F.filter(_runs(F.col("pairs"), WINDOW - 1, STEP), lambda r: shares(r["pairs"])),
        lambda r: F.struct(r["start"].alias("start"), _band_keys(r["pairs"]).alias("keys"), _part(
            F.col("pairs"), begin(r["start"]), r["start"] + WINDOW + MAX_PAIRS).alias("near")))).alias("at"))
    known_keys = sorted({row["key"] for row in found_keys})
    found = (windows.select("_id", "at.start", "at.near", F.explode(F.filter(
        "at.keys", lambda key: key.isin(known_keys))).alias("key")).join(F.broadcast(keys), "key"))
    first = F.greatest(F.col("start") - F.size("wanted"), F.lit(0))
    around = F.slice("near", first - begin(F.col("start")) + 1, WINDOW + 2 * F.size("wanted"))
    both = F.size(F.array_intersect("wanted", around)) / F.size(F.array_distinct("wanted"))
    # Versions and kinds of one license differ by a word: the nearest one at a place counts.
    kinds = Window.partitionBy("_id", "start", F.split("license", "-")[0])
    return (found.select("_id", "start", "license", both.alias("containment"), first.alias("first_pair"))
            .where(F.col("containment") >= min_containment)
            .withColumn("most", F.max("containment").over(kinds)).where("containment = most")
            .groupBy("_id", "license").agg(F.max(F.struct(
                "containment", (-F.col("first_pair")).alias("at"))).alias("best"))
            .select(F.col("_id").alias(id_col), "license", "best.containment",
                    (-F.col("best.at")).alias("first_pair")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return find_notices(read_rows(spark, root, "documents"), "doc_id")
