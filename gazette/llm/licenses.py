"""Find licence names and licence notices in texts by voting on diagonals.

Every pair of neighbouring words of every text is joined to the places where templates hold the
same pair. Text place minus template place names a diagonal: an unchanged copy votes for one
diagonal only, and each inserted or missing word moves the votes to a diagonal next to it. So the
votes are added up by diagonal, neighbouring diagonals are merged into spans, and a span counts
if enough of its words are those of the template. Names must match word for word.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Licence names and their labels; every place where one stands counts.
NAMES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

#: Sentences that licence their text, and the labels of the exact licence. At most 64 words each.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license", "apache-2.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "lgpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("licensed under cc by 4 0", "cc-by-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
]

LEAST_SHARE = 0.8
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT = ("doc_id", "text_hash")


def _templates(spark: SparkSession, names: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each template; ``bit`` marks its place and ``slack`` the step between merged diagonals."""
    rows = []
    for number, (text, label) in enumerate([*names, *notices]):
        words, exact = re.findall(_WORD, text.lower()), number < len(names)
        if not 2 <= len(words) <= 64:
            raise ValueError(f"a template needs 2 to 64 words: {text}")
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        rows += [(number, label, exact, len(pairs), 0 if exact else 1 + len(pairs) // 8, pair, place, 1 << place) for place, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, slack int, pair string, place int, bit bigint")
    return table.withColumn("hash", F.xxhash64("pair"))


def find_licenses(docs: DataFrame, names: list[tuple[str, str]] = NAMES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``places``, where its text holds a template.

    A place has the template's label, whether it is a name, its first word and the word after its
    last one (counted from 0), and the share of words that agree. Words are runs of ASCII letters
    and digits and of all other characters outside ASCII, in lower case.

    A null text is empty and has no places. Rows with missing or repeated ids each get their own
    row. Other columns of ``docs`` play no part.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # No letter outside ASCII turns into one that occurs in a name when it is put in lower case.
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = F.zip_with("words", following, lambda a, b: F.concat(a, F.lit(" "), b))  # the last is null
    spoken = texts.select(*_DOCUMENT, F.posexplode(pairs).alias("at", "spoken")).withColumn("spoken_hash", F.xxhash64("spoken"))
    templates = F.broadcast(_templates(docs.sparkSession, names, notices))  # as many rows as the templates have words
    hits = spoken.join(templates, (F.col("spoken_hash") == F.col("hash")) & (F.col("spoken") == F.col("pair")))
    kind = ["template", "label", "exact", "pairs", "slack"]
    # Marks instead of counts: equal rows, which share their hits, vote once.
    votes = hits.groupBy(*_DOCUMENT, *kind, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or("bit").alias("votes"), F.min("at").alias("first"), (F.max("at") + 2).alias("end")
    )
    along = Window.partitionBy(*_DOCUMENT, "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    bands = votes.withColumn("far", far.cast("int")).withColumn("band", F.sum("far").over(along))
    spans = bands.groupBy(*_DOCUMENT, *kind, "band").agg(F.bit_or("votes").alias("votes"), F.min("first").alias("first"), F.max("end").alias("end"))
    agree = F.bit_count("votes") / F.greatest(F.col("pairs"), F.col("end") - F.col("first") - 1)
    sure = spans.withColumn("share", agree).where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= LEAST_SHARE))
    place = F.struct("first", "end", "label", "exact", "share")
    found = sure.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(F.sort_array(F.collect_list(place)).alias("places"))
    sizes = texts.select(*_DOCUMENT, F.size("words").cast("bigint").alias("n_words"))
    joined = sizes.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("places", F.array().cast(found.schema["places"].dataType)).alias("places"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where licence names stand in it."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    start = F.transform(names, lambda p: p["first"].cast("bigint"))
    return found.select(
        "doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"), F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
