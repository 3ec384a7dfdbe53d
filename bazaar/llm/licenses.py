"""License texts and notices inside documents.

Windows over a document's word shingles are matched to templates by MinHash;
what that retrieves is verified by the share of the template's shingles that
the window holds.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import kept
from .words import gram_hashes, lower_words, with_value, word_hashes

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 0.005

# Notices and short texts of public licenses, by SPDX identifier.
LICENSE_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software",
    ),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    ("LGPL-2.0", "licensed under the GNU Library General Public License, version 2"),
    (
        "LGPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your"
        " option) any later version.",
    ),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    (
        "LGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]


def license_templates(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the built-in templates."""
    return spark.createDataFrame(LICENSE_TEXTS, "license string, text string")


def _shingled(texts: DataFrame, text_column: str) -> DataFrame:
    """Adds ``shingles``, the hashes of the text's runs of ``SHINGLE_WORDS`` words."""
    texts = with_value(texts, "word_hashes", word_hashes(lower_words(text_column)))
    return with_value(texts, "shingles", gram_hashes("word_hashes", SHINGLE_WORDS)).drop("word_hashes")


def _step(size: int) -> int:
    """How far apart windows start that are to hold runs of up to ``size`` shingles."""
    return max(1, size // 4)


def _bands(smallest: int, size: int, containment: float, miss: float) -> int:
    """How many MinHash bands retrieve a template with a probability of ``1 - miss``.

    A band matches with the probability of the Jaccard similarity, which is
    least for the ``smallest`` template in a window of its size class.
    """
    window = size + _step(size) - 1
    held = ceil(containment * smallest)
    similarity = held / (window + smallest - held)
    return 1 if similarity >= 1 else ceil(log(miss) / log(1 - similarity))


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    miss: float = MISS_PROBABILITY,
) -> DataFrame:
    """``id``, ``license`` and ``containment`` of each license that a document holds.

    ``templates`` has the columns ``license`` and ``text``, with at least five
    words; shorter ones say too little and are ignored, like null ones.
    ``containment`` is the largest share of a template's five-word shingles found
    in one window.  Windows come in sizes by powers of two, each overlapping the
    next so that a template of that size lies whole in one of them.  Where templates
    of several licenses match the same place, the one that fits best counts.  Documents
    without a match, null and empty texts have no row; ids may repeat or be null
    and count as one document.
    """
    templates = templates.select("license", "text").where("license is not null and text is not null")
    templates = _shingled(templates, "text").withColumn("shingles", F.array_distinct("shingles"))
    size = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    templates = kept(templates.where(F.size("shingles") > 0).select("license", "shingles", size.alias("size")))
    sizes = {
        row.size_class: (row.size_class, _step(row.size_class), _bands(row.smallest, row.size_class, min_containment, miss))
        for row in templates.groupBy(F.col("size").alias("size_class"))
        .agg(F.min(F.size("shingles")).alias("smallest"))
        .collect()
    }
    found = "id {}, license string, containment double"
    row = F.monotonically_increasing_id().alias("row")
    docs = docs.select(row, F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not sizes:
        return docs.sparkSession.createDataFrame([], found.format(docs.schema["id"].dataType.simpleString()))
    most = max(bands for _, _, bands in sizes.values())

    def signatures(shingles: str):
        """For each band the shingles in an order of its own: the smallest stands for a window."""
        in_order = lambda band: lambda shingle: F.xxhash64(shingle, F.lit(band))
        return F.array(*(F.transform(shingles, in_order(band)) for band in range(most)))

    classes = F.array(
        *(
            F.struct(F.lit(s).alias("size"), F.lit(step).alias("step"), F.lit(bands).alias("bands"))
            for s, step, bands in sizes.values()
        )
    )

    own = templates.withColumn("all", signatures("shingles"))
    own = own.select("license", "shingles", "size", F.posexplode("all").alias("band", "hashes"))
    own = own.select(
        F.col("license"),
        F.col("shingles").alias("wanted"),
        F.col("size").alias("own_size"),
        F.col("band").alias("own_band"),
        F.array_min("hashes").alias("least"),
    )
    rows = _shingled(docs, "text").drop("text").where(F.size("shingles") > 0)
    rows = with_value(rows, "all", signatures("shingles"))
    rows = rows.select("row", "id", "shingles", "all", F.explode(classes).alias("class"))
    rows = rows.select("row", "id", "shingles", "class", F.posexplode(F.slice("all", F.lit(1), F.col("class.bands"))).alias("band", "hashes"))
    starts = F.sequence(F.lit(0), F.size("shingles") - 1, F.col("class.step"))
    rows = rows.select("*", F.explode(starts).alias("start"))
    width = F.col("class.size") + F.col("class.step") - 1
    rows = rows.withColumn("least", F.array_min(F.slice("hashes", F.col("start") + 1, width)))
    # The templates are a table of license texts, by its nature far below any broadcast limit.
    matched = rows.join(
        F.broadcast(own),
        (rows["least"] == own["least"]) & (rows["band"] == own["own_band"]) & (rows["class.size"] == own["own_size"]),
    )
    window = F.slice("shingles", F.col("start") + 1, width)
    containment = F.size(F.array_intersect("wanted", window)) / F.size("wanted")
    matched = matched.select("row", "id", "license", "wanted", "start", window.alias("window"), containment.alias("containment"))
    places = _places(matched.where(F.col("containment") >= min_containment))
    return _best_fits(places, max(sizes)).groupBy("id", "license").agg(F.max("containment").alias("containment"))


def _places(matched: DataFrame) -> DataFrame:
    """Where in its window each template fits best: shingles ``first`` to ``end``, and the share ``fit`` held there."""
    size = F.size("wanted")
    offsets = F.sequence(F.lit(0), F.greatest(F.size("window") - size, F.lit(0)))
    held = lambda at: F.size(F.array_intersect("wanted", F.slice("window", at + 1, size)))
    best = F.array_max(F.transform(offsets, lambda at: F.struct(held(at).alias("held"), (-at).alias("back"))))
    first = F.col("start") - F.col("best.back")
    return with_value(matched, "best", best).select(
        "row", "id", "license", "containment", first.alias("first"), (first + size).alias("end"), (F.col("best.held") / size).alias("fit")
    ).distinct()


def _best_fits(places: DataFrame, longest: int) -> DataFrame:
    """``places`` without those that overlap a better fit of another license.

    Places are compared within blocks of ``longest`` shingles, so a text with
    many notices costs no more than its length.
    """
    columns = places.columns
    block = lambda at: F.floor(at / longest)
    blocks = places.withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("end") - 1))))
    blocks = blocks.groupBy("row", "block").agg(F.collect_list(F.struct(*columns)).alias("all"))
    blocks = blocks.select("all", F.explode("all").alias("own"))
    better = lambda other: (
        (other["license"] != F.col("own.license"))
        & (other["fit"] > F.col("own.fit"))
        & (other["first"] < F.col("own.end"))
        & (other["end"] > F.col("own.first"))
    )
    judged = blocks.select("own.*", F.exists("all", better).alias("beaten"))
    return judged.groupBy(*columns).agg(F.max("beaten").alias("beaten")).where("not beaten").drop("beaten")
