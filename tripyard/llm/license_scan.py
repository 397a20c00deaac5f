"""License notices in texts, by an exact set-similarity join.

Every sentence of a text is a block, and a block carries a notice if it holds
nearly all of the notice's distinct words.  Words are ordered by how many
texts of the corpus hold them, the rarest first.  A block that holds enough of a notice
must then share one of the notice's few rarest words, so only texts with such
a word are cut into blocks, and only blocks that share one meet a notice.
All of it is built-in column functions.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.scratch import saved

#: A word is a run of ASCII digits and letters and of all characters beyond ASCII; the other characters lie between words.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A sentence ends at a mark before white space, or at an empty line.
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"

#: Phrases that name a license outright, with its label.
PHRASES = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

#: Usual notices, one sentence each, with the label of their license.
NOTICES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
CONTAINED = 0.9


def _words(text: Column) -> Column:
    """Words of a lower-cased text; the list may begin or end with an empty string."""
    return F.split(text, GAP, -1)


def _word_count(words: Column) -> Column:
    ends = (F.element_at(words, 1) == "").cast("long") + (F.element_at(words, -1) == "").cast("long")
    return F.greatest(F.size(words) - ends, F.lit(0)).cast("long")


def _phrase(words: str) -> str:
    return words.replace(" ", GAP)


ANY_PHRASE = f"(?<!{WORD_CHARACTER})(?:{'|'.join(_phrase(words) for words, _ in PHRASES)})(?!{WORD_CHARACTER})"


def notice_words(notice: str) -> set[str]:
    return set(re.split(GAP, notice.lower())) - {""}


def _by_rarity(lowered: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that hold them, the fewest first."""
    held = lowered.select(F.explode(F.array_intersect(F.array(*map(F.lit, words)), _words(F.col("lowered")))).alias("word"))
    counts = {row.word: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _labels(text: Column) -> Column:
    named = [F.when(text.rlike(f"(?<!{WORD_CHARACTER}){_phrase(w)}(?!{WORD_CHARACTER})"), F.lit(label)) for w, label in PHRASES]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))


def scan(
    documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, contained: float = CONTAINED
) -> DataFrame:
    """``documents`` with the license notices and license names in each ``text``.

    Adds ``n_words``; for the places where a phrase of ``PHRASES`` stands
    their number ``n_places``, the ``first_place`` and ``last_place`` (words
    from 0, null without any) and sorted labels ``named``; and ``notices``,
    structs of ``label``, ``contained`` (the share of the notice's distinct words in
    the block, at least ``contained``) and ``block``, one for each sentence and notice.

    Letter case is ignored.  A null or empty text has no words and no notices.  Rows that
    repeat are returned each.  All columns of ``documents`` stay; one named like
    an added column is replaced.
    """
    index = []
    rows = documents.select(F.struct("*").alias("row"), F.lower(F.coalesce("text", F.lit(""))).alias("lowered"))
    order = _by_rarity(rows, sorted(set().union(*(notice_words(n) for _, n in notices))))
    for number, (label, notice) in enumerate(notices):
        own = [word for word in order if word in notice_words(notice)]
        need = ceil(contained * len(own))
        index += [(word, number, label, own, i, need) for i, word in enumerate(own[: len(own) - need + 1])]
    rare = F.array(*[F.lit(word) for word in sorted({entry[0] for entry in index})])
    least = min((entry[-1] for entry in index), default=1)

    text = F.col("lowered")
    blocks = F.transform(
        F.split(text, SENTENCE_END, -1),
        lambda block: F.struct(
            block.alias("block"), F.array_intersect(F.array(*map(F.lit, order)), _words(block)).alias("words")
        ),
    )
    blocks = F.filter(blocks, lambda b: (F.size(b["words"]) >= least) & F.arrays_overlap(b["words"], rare))
    none = F.array().cast("array<struct<block:string,words:array<string>>>")
    before = lambda pattern: _word_count(_words(F.regexp_extract(text, f"(?s)^({pattern}){ANY_PHRASE}", 1)))
    named = F.col("is_named")
    found = rows.withColumns({"words": _words(text), "is_named": text.rlike(ANY_PHRASE)}).select(
        F.monotonically_increasing_id().alias("number"),
        "row",
        _word_count(F.col("words")).alias("n_words"),
        F.when(named, F.regexp_count(text, F.lit(ANY_PHRASE))).otherwise(0).cast("long").alias("n_places"),
        F.when(named, before(".*?")).alias("first_place"),
        F.when(named, before(".*")).alias("last_place"),
        F.when(named, _labels(text)).otherwise(F.array().cast("array<string>")).alias("named"),
        F.when(F.arrays_overlap("words", rare), blocks).otherwise(none).alias("blocks"),
    )
    # Numbers stay with their rows once these are written.
    found = saved(found, "license-blocks")

    kinds = "word string, notice int, label string, own array<string>, place int, need int"
    prefixes = F.broadcast(documents.sparkSession.createDataFrame(index, kinds))
    shared = found.select("number", F.posexplode("blocks").alias("at", "found")).select(
        "number", "at", "found.*", F.posexplode("found.words").alias("block_place", "word")
    )
    # Beyond the first shared word neither side may have too few words left.
    enough = (F.size("words") - F.col("block_place") >= F.col("need")) & (F.size("own") - F.col("place") >= F.col("need"))
    pairs = shared.join(prefixes, "word").where(enough).withColumn("both", F.array_intersect("own", "words"))
    pairs = pairs.where((F.size("both") >= F.col("need")) & (F.element_at("both", 1) == F.col("word")))
    notice = F.struct("at", "notice", "label", (F.size("both") / F.size("own")).alias("contained"), "block")
    by_row = pairs.groupBy("number").agg(F.array_sort(F.collect_list(notice)).alias("notices"))
    by_row = by_row.select("number", F.transform("notices", lambda n: n.dropFields("at", "notice")).alias("notices"))

    added = ["n_words", "n_places", "first_place", "last_place", "named", "notices"]
    nothing = F.array().cast("array<struct<label:string,contained:double,block:string>>")
    joined = found.drop("blocks").join(by_row, "number", "left").withColumn("notices", F.coalesce("notices", nothing))
    return joined.select(*[F.col("row").getField(c).alias(c) for c in documents.columns if c not in added], *added)
