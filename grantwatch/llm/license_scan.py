"""Finds license notices in documents by MinHash bands over text windows.

Windows as long as a notice are looked up by bands of MinHash values. A window that
holds 80 % of a notice's two-word shingles has a similarity of at least 0.67 with
it, and then shares one of 12 bands of two values with probability 0.999. What the
bands retrieve is verified by exact containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.llm.aligned_windows import aligned_windows, reference_words, shingle_hashes
from grantwatch.llm.quality_rules import bound
from grantwatch.llm.storage import small_side, stored

SPDX_NAMES = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
              "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
              "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only",
              "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib")
# How texts name a license, by SPDX identifier: short notices, and the standard headers and grants
# of the licenses themselves.
NOTICES = (
    *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
                "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
SEARCH_WORDS, SHINGLE_WORDS, PERCENT = 3, 2, 80
BANDS, BAND_SIZE = 12, 2


def band_keys(shingles: Column) -> Column:
    """One key per band of MinHash values."""
    def lowest(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(seed))))

    return F.array(*[F.xxhash64(F.lit(band), *[lowest(band * BAND_SIZE + k)
                                               for k in range(BAND_SIZE)])
                     for band in range(BANDS)])


def _plain(table: DataFrame) -> DataFrame:
    """Letters and digits only, so that punctuation around a notice does not matter."""
    return table.withColumn("text", F.regexp_replace("text", r"[^\p{L}\p{N}]+", " "))


def find_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """All (doc_id, license, containment, start_word) where a document holds a notice.

    ``docs`` needs ``doc_id`` and ``text``, ``notices`` needs ``license`` and ``text``. Containment is
    the share of the notice's two-word shingles in the window, 0.8 or more, at the best
    place; where two notices fit the same place, the one contained more wins, then the longer one. Letter
    case and punctuation do not count. NULL or empty texts hold nothing, notices of fewer than three words are
    found nowhere, and repeated rows count once.
    """
    known = stored(reference_words(_plain(notices), "license"), "notices")
    signed = known.select("reference", shingle_hashes(F.col("words"), SHINGLE_WORDS).alias("wanted"))
    keys = signed.select("reference", "wanted", F.explode(band_keys(F.col("wanted"))).alias("band"))
    windows = aligned_windows(_plain(docs.select("doc_id", "text")), known, SEARCH_WORDS).select(
        "doc_id", "start", shingle_hashes(F.col("words"), SHINGLE_WORDS).alias("held")) \
        .filter(F.size("held") > 0)
    retrieved = (stored(windows, "windows")
                 .select("doc_id", "start", "held", F.explode(band_keys(F.col("held"))).alias("band"))
                 .join(small_side(stored(keys, "notice-bands")), "band"))
    share = bound(F.array_distinct("wanted"), lambda wanted: F.size(
        F.array_intersect(wanted, F.col("held"))) / F.size(wanted))
    verified = (retrieved.select("doc_id", "start", F.col("reference").alias("license"),
                                 F.size("wanted").alias("size"), share.alias("containment"))
                .filter(F.col("containment") * 100 >= PERCENT))
    best = verified.groupBy("doc_id", "start").agg(F.max_by(
        F.struct("license", "containment"), F.struct("containment", "size", "license")).alias("best"))
    return best.select("doc_id", "start", "best.*").groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"),
        F.min_by("start", F.struct(-F.col("containment"), "start")).alias("start_word"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in ``documents``."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.createDataFrame(NOTICES, "license string, text string"))
