"""Find licence notices in texts: MinHash bands over windows retrieve them, shingle containment verifies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices by which texts state their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
BANDS = 24
BREAKS = "\t\n\r\f\v.,;:!?()[]{}<>\"'`*/\\|_=+-#"


def _shingles(text: Column, size: int) -> Column:
    """An array with the hashes of a text's `size`-word shingles in order, or without any for a short text.

    Letters are lower-cased and punctuation counts as space.
    """
    words = F.array_remove(F.split(F.translate(F.lower(text), BREAKS, " " * len(BREAKS)), " "), "")
    long_enough = F.filter(F.array(words), lambda w: F.size(w) >= size)
    places = lambda w: F.sequence(F.lit(1), F.size(w) - size + 1)
    return F.transform(long_enough, lambda w: F.transform(places(w), lambda i: F.xxhash64(F.slice(w, i, size))))


def _bands(shingles: Column) -> Column:
    """The smallest hash under each of the permutations; every band is one of them."""
    salts = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.xxhash64(k))
    return F.transform(salts, lambda s: F.array_min(F.transform(shingles, lambda h: h.bitwiseXOR(s))))


def notices(spark: SparkSession, listed=NOTICES) -> DataFrame:
    """The listed notices as rows (license, notice)."""
    return spark.createDataFrame(listed, "license string, notice string")


def find_licenses(
    docs: DataFrame, templates: DataFrame, keep: list[str], shingle: int = 5, contained: float = 0.8, text: str = "text"
) -> DataFrame:
    """Rows (keep..., license, containment, at), one for each text and licence whose notice it holds.

    Each text is cut into overlapping windows, twice as long as the notices looked for (in steps of powers of
    two) and half a window apart, so a whole notice lies in one of them. A window retrieves the notices with
    which it shares the smallest shingle hash under one of 24 permutations. One that holds four fifths of a notice has a
    Jaccard similarity of 0.2 or more with it, hence is retrieved with a probability of at least 99.5%. What
    counts in the end is the share of the notice's shingles that the window holds: `contained` or more.
    `at` is the first shingle of the best window. Notices of fewer words than a shingle are never found;
    null, empty and short texts give no rows. `templates` has rows (license, notice) and is a short list.
    Input columns named like the results give way to them.
    """
    known = templates.select("license", F.explode(_shingles(F.col("notice"), shingle)).alias("notice")).select("license", F.array_distinct("notice").alias("notice"))
    known = known.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")).withColumn("bands", _bands(F.col("notice")))
    # Every shingle by which some band could retrieve a notice: texts without any of them need no windows.
    keys = known.select(F.explode("notice").alias("h")).agg(F.collect_set("h")).scalar()
    spans = known.agg(F.collect_set("span")).scalar()

    own = F.struct(*[docs[f"`{c}`"] for c in keep if c.lower() not in ("license", "containment", "at")])
    rows = docs.select(own.alias("row"), F.explode(_shingles(docs[text], shingle)).alias("hashes"))
    rows = rows.where(F.arrays_overlap("hashes", keys)).select("row", F.monotonically_increasing_id().alias("text"), "hashes", F.explode(spans).alias("span"))
    starts = F.sequence(F.lit(1), F.size("hashes"), F.col("span"))
    windows = F.transform(starts, lambda i: F.struct(i.alias("at"), F.slice("hashes", i, 2 * F.col("span")).alias("held")))
    windows = rows.select("row", "text", "span", F.inline(windows)).where(F.arrays_overlap("held", keys))
    banded = windows.select("row", "text", "span", "at", "held", F.posexplode(_bands(F.col("held"))).alias("band", "value"))
    retrieved = known.select("license", "notice", "span", F.posexplode("bands").alias("band", "value"))
    found = banded.join(F.broadcast(retrieved), ["span", "band", "value"])
    share = F.size(F.array_intersect("notice", "held")) / F.size("notice")
    found = found.select("row", "text", "license", share.alias("containment"), "at").where(F.col("containment") >= contained)
    best = found.groupBy("text", "license").agg(F.first("row").alias("row"), F.max(F.struct("containment", -F.col("at"))).alias("best"))
    return best.select("row.*", "license", F.col("best.containment").alias("containment"), (-F.col("best.col2")).alias("at"))
