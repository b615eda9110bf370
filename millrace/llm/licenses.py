"""Find licence notices in documents by MinHash candidates and exact containment.

Notices of several versions of a licence differ in few words, so a text can hold
most of each. Only the version that it holds best is reported at one place.

Texts are compared as sets of ``WORDS``-word shingles. Each notice has ``BANDS``
MinHash values, and each is the notice's smallest shingle under another hash
function. Documents are read as overlapping windows, twice as long as the
notice and one notice apart, so any copy lies within one window. A window is a
candidate in a band when it holds that band's smallest shingle. A window that
has a share s of the notice's shingles does so with probability s, so it is
missed by all bands with probability (1 - s) ** BANDS: below 1 in 10 million at
a share of 0.8. Candidates are then verified by the exact share of shingles.

Everything on the path of the documents is a built-in function. The notices are
a small table; their shingles become constants of the plan.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common import folded

WORDS = 5
BANDS = 10
CONTAINMENT = 0.8
HELD = "license_id string, band long, notice array<long>, rivals array<array<long>>"

# GNU licences and their versions, as short notices name them.
_GNU = {
    "GPL": ("General Public License", ("1", "2", "3")),
    "LGPL": ("Lesser General Public License", ("2.1", "3")),
    "AGPL": ("Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_SCOPES = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_header(name: str, version: str) -> str:
    return (f"is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation; either version {version}, or (at your option) any later version.")


def _spdx(version: str) -> str:
    return version if "." in version else f"{version}.0"


# Usual notices by SPDX identifier. Several notices of one licence differ in what follows the version.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": "you may not use this file except in compliance with the License. "
                         "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
               "rights to this work.",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the "
               "Eclipse Public License v1.0",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the "
               "Eclipse Public License 2.0",
    "GPL-1.0-header": _gnu_header("General Public License", "1"),
    "GPL-2.0-header": _gnu_header("General Public License", "2 of the License"),
    "GPL-2.0-only-header": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                           "version 2 as published by the Free Software Foundation.",
    "GPL-3.0-header": _gnu_header("General Public License", "3 of the License"),
    "LGPL-2.0-header": _gnu_header("Library General Public License", "2 of the License"),
    "LGPL-2.1-header": _gnu_header("Lesser General Public License", "2.1 of the License"),
    "LGPL-3.0-header": _gnu_header("Lesser General Public License", "3 of the License"),
    "AGPL-3.0-header": _gnu_header("Affero General Public License", "3 of the License"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                      "software and associated documentation files",
    "MPL-1.0": "The contents of this file are subject to the Mozilla Public License Version 1.0",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{f"{key}-{_spdx(v)}": f"This work is licensed under the GNU {name}, version {v}."
       for key, (name, versions) in _GNU.items() for v in versions},
    **{f"CC-{key}-{v}-notice": f"This work is licensed under a Creative Commons "
       f"{name if v == '4.0' else name.replace('Derivatives', 'Derivs')} {v} {scope} License."
       for key, name in _CREATIVE_COMMONS.items() for v, scope in _SCOPES.items() if (key, v) != ("BY", "4.0")},
    **{f"CC-{key}-{v}": f"Licensed under CC {key} {v}." for key in _CREATIVE_COMMONS for v in _SCOPES},
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-4.0-short": "Licensed under CC BY 4.0.",
}


def word_hashes(text: Column) -> Column:
    """Hashes of the runs of digits, letters and non-ASCII characters."""
    words = F.split(folded(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def shingles(hashes: Column, words: int = WORDS) -> Column:
    """Hashes of every ``words`` neighbouring words; none for a shorter text."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (words - 1), F.lit(0))),
                       lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, words)]))


def _smallest_shingle(band: int) -> Column:
    return F.array_min(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(band)), s.alias("s"))))["s"]


def notice_shingles(notices: DataFrame) -> DataFrame:
    """``license_id``, distinct shingles and the smallest one in each band."""
    sets = (notices.select("license_id", word_hashes(F.col("text")).alias("hashes"))
            .select("license_id", F.array_distinct(shingles(F.col("hashes"))).alias("shingles"))
            .where(F.size("shingles") > 0))
    return sets.withColumn("bands", F.array_distinct(F.array(*map(_smallest_shingle, range(BANDS)))))


def license_notices(rows: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """The notices (``license_id``, ``text``) that documents hold.

    One row per document id and notice: the largest share of the notice's
    shingles in a window, the window's first word, and the number of windows.
    A notice found in part is left out where a similar one, found to a larger
    share, holds all that was found of it. Null texts and texts or notices of fewer than five words match nothing.
    Repeated rows count as one document; other columns are ignored.
    """
    known = notice_shingles(notices).collect()
    bands = sorted({s for r in known for s in r.bands})
    longest = max((len(r.shingles) for r in known), default=1)
    # Similar notices that can hold all that is found of a notice.
    rivals = {r.license_id: [o.shingles for o in known if set(o.shingles) != set(r.shingles)
                             and len({*o.shingles} & {*r.shingles}) >= containment * len(r.shingles)] for r in known}
    table = F.explode(F.from_json(F.lit(json.dumps([
        {"license_id": r.license_id, "band": band, "notice": r.shingles, "rivals": rivals[r.license_id]}
        for r in known for band in r.bands])), f"array<struct<{HELD}>>"))
    spark = rows.sparkSession
    held = (spark.range(1).select(table.alias("n")).select("n.*") if known else
            spark.createDataFrame([], HELD))

    # Around each band shingle, as much of the document as the widest window and a notice on both sides can reach.
    reach = 3 * longest
    hits = F.filter(F.transform("shingles", lambda s, i: F.when(s.isin(bands), i)), lambda i: i.isNotNull())
    around = F.transform(hits, lambda i: F.struct(
        i.alias("at"), F.get("shingles", i).alias("band"), F.greatest(i - reach, F.lit(0)).alias("first"),
        F.slice("shingles", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach).alias("near")))
    found = (rows.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("hashes"))
             .select("doc_id", shingles(F.col("hashes")).alias("shingles"))
             .select("doc_id", F.explode_outer(around).alias("hit")).where("hit is not null")
             .select("doc_id", "hit.*").join(F.broadcast(held), "band"))
    size = F.size("notice")
    windows = (found.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
               .withColumn("window", ((F.floor(F.col("at") / size) - F.col("back")) * size).cast("int"))
               .where("window >= 0 or back = 0"))
    inside = F.slice("near", F.col("window") - F.col("first") + 1, 2 * size)
    share = F.size(F.array_intersect("notice", inside)) / size

    # A window can cut a notice, so similar ones are compared with a notice's length more on both sides.
    start = F.greatest(F.col("window") - size, F.col("first"))
    around_window = F.slice("near", start - F.col("first") + 1, F.col("window") + 3 * size - start)
    own = F.array_intersect("notice", "wide")

    def better(rival: Column) -> Column:
        held_too = F.array_intersect(rival, F.col("wide"))
        rival_share = F.size(held_too) / F.size(rival)
        return ((rival_share >= containment) & (rival_share > F.size(own) / size)
                & (F.size(F.array_except(own, held_too)) == 0))

    return (windows.withColumn("share", share).where(F.col("share") >= containment)
            .withColumn("wide", around_window).where(~F.exists("rivals", better))
            .groupBy("doc_id", "license_id", "window").agg(F.max("share").alias("share"))
            .groupBy("doc_id", "license_id")
            .agg(F.max("share").alias("containment"), F.min("window").alias("first_word"),
                 F.count(F.lit(1)).alias("windows")))
