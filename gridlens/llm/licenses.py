"""License notices in documents, by MinHash over text windows.

A notice's MinHash is, for each of several hash functions, its shingle with the
lowest hash. A window of text that resembles the notice shares such a shingle
with high probability: at a similarity of 0.8, eight bands of one shingle all
miss with probability 0.2 ** 8. Windows overlap fully, one for each place where
a shingle of a band occurs, aligned with the notice. Each retrieved notice is
then verified by the exact share of its shingles in the window. Of notices that
overlap, the one with most shingles there is reported. A notice shorter than a
shingle is one shingle of its own length.

Everything is built-in column functions; only the notices' own shingles, a
table of a few hundred rows, pass through the driver. Defined results: a null
text has no words; a text shorter than a notice's shingles does not have it; repeated rows
are scanned one by one and reported once; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.columns import let, split_words

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 8



def _gnu(name: str, version: str, work: str = "program") -> str:
    """The header that the GNU licenses ask for."""
    return (
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )


def _plain(name: str, version: str) -> str:
    return f"This work is licensed under the GNU {name}, version {version}."


def _creative_commons(kind: str, name: str, version: str) -> tuple[str, ...]:
    port = "International" if version == "4.0" else "Unported"
    return (
        f"Licensed under CC {kind} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {port} License.",
        f"This work is licensed under CC {kind} {version}.",
    )


_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices by the SPDX identifier of their license.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
        "Licensed under the MIT License.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ),
    "GPL-3.0": (_plain(_GPL, "3"), _gnu(_GPL, "3")),
    "GPL-2.0": (_plain(_GPL, "2"), _gnu(_GPL, "2")),
    "LGPL-3.0": (_plain(_LGPL, "3"), _gnu(_LGPL, "3"), _gnu(_LGPL, "3", "library")),
    "LGPL-2.1": (_plain(_LGPL, "2.1"), _gnu(_LGPL, "2.1"), _gnu(_LGPL, "2.1", "library")),
    "AGPL-3.0": (_plain(_AGPL, "3"), _gnu(_AGPL, "3")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "BSD-2-Clause": (_BSD,),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    **{f"CC-{kind}-{v}": _creative_commons(kind, name, v) for kind, name in _CC.items() for v in ("3.0", "4.0")},
    "LicenseRef-all-rights-reserved": ("All rights reserved.",),
}

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``size`` words, in order, without regard to case and punctuation."""
    words = split_words(F.lower(F.translate(text, _PUNCTUATION, " " * len(_PUNCTUATION))))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        runs = F.transform(starts, lambda i: F.xxhash64(*(w[i + k] for k in range(size))))
        return F.when(F.size(w) >= size, runs).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashes)


def _matches(docs: DataFrame, templates: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Places where a notice may be, with the share of its shingles there; shingles have ``size`` words."""
    spark = docs.sparkSession
    # For each band, the shingle that hashes lowest and its place in the notice.
    lowest = [
        F.array_min(F.transform("shingles", lambda h, i: F.struct(F.xxhash64(h, F.lit(band)).alias("rank"), h.alias("shingle"), i.alias("place"))))
        for band in range(BANDS)
    ]
    bands = templates.withColumn("band", F.explode(F.array(*lowest))).select("license", "notice", "shingles", "band.shingle", "band.place").distinct()
    known = bands.collect()
    keys = sorted({r["shingle"] for r in known})
    reach = max((len(r["shingles"]) for r in known), default=1)
    reach += -(-reach // 4)  # room for words put in

    def hits(all_shingles: Column) -> Column:
        def around(h: Column, i: Column) -> Column:
            first = F.greatest(i - reach, F.lit(0))
            window = F.slice(all_shingles, first + 1, F.lit(2 * reach + 1))
            return F.when(h.isin(keys), F.struct(h.alias("shingle"), i.alias("at"), first.alias("first"), window.alias("window")))

        return F.array_compact(F.transform(all_shingles, around))

    # An outer explode: the inner one would work out the windows twice, to drop texts without any first.
    found = docs.select(F.col(id_col).alias("doc_id"), F.explode_outer(let(_shingles(F.col(text_col), size), hits)).alias("hit"))
    found = found.where("hit is not null").select("doc_id", "hit.*")
    table = spark.createDataFrame(known, bands.schema)
    n = F.size("shingles")
    slack = F.ceil(n / 4).cast("int")
    start = F.greatest(F.col("at") - F.col("place") - slack, F.col("first"))
    window = F.slice("window", start - F.col("first") + 1, n + 2 * slack)
    share = F.size(F.array_intersect("shingles", window)) / F.size(F.array_distinct("shingles"))
    return found.join(F.broadcast(table), "shingle").select(
        "doc_id", "license", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), n.alias("n"), share.alias("containment")
    )


def find_licenses(
    docs: DataFrame,
    notices: dict[str, tuple[str, ...]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document and license: where its best notice begins (in words) and how much of it is there."""
    by_size: dict[int, list] = {}
    for name, texts in notices.items():
        for k, text in enumerate(texts):
            n_words = len(text.translate(str.maketrans(_PUNCTUATION, " " * len(_PUNCTUATION))).split())
            if n_words:
                by_size.setdefault(min(n_words, SHINGLE_WORDS), []).append((name, k, text))
    matched = None
    for size, rows in by_size.items():
        templates = docs.sparkSession.createDataFrame(rows, "license string, notice int, text string")
        templates = templates.select("license", "notice", _shingles(F.col("text"), size).alias("shingles"))
        part = _matches(docs, templates, size, id_col, text_col).withColumn("end", F.col("start") + F.col("n") + size - 1)
        matched = part if matched is None else matched.unionByName(part)
    # The most shingles first; what overlaps a notice already taken is another reading of the same words.
    ranked = F.struct((F.col("containment") * F.col("n")).alias("shared"), "containment", (-F.col("start")).alias("s"), "end", "license")
    places = matched.where(F.col("containment") >= min_containment).groupBy("doc_id").agg(F.sort_array(F.collect_set(ranked), False).alias("all"))

    def take(taken: Column, m: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (-t["s"] < m["end"]) & (-m["s"] < t["end"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(m)))

    kept = places.select("doc_id", F.explode(F.aggregate("all", F.slice("all", 1, 0), take)).alias("m"))
    best = F.max(F.struct("m.containment", "m.s"))
    return kept.groupBy("doc_id", "m.license").agg(best.alias("b")).select("doc_id", "license", (-F.col("b.s")).alias("start_word"), "b.containment")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of the documents."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
