"""Find license notices in texts, by name and by likeness to known notices.

A notice counts as found where a block of text holds nearly all words of a
template.  Blocks are found by an exact set-similarity join:

* template words are ranked by how many texts have them, rarest first.  A block
  that holds enough of a template also holds one of its first few words, so only
  the places of these rare words are looked at;
* the block around such a place is as long as the template on either side;
* a block too short, or with too few words from there on, is left out;
* the words that both have are then counted.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of a template's different words that a block must hold.
MIN_CONTAINMENT = 0.9

#: Names that mark a license wherever their words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of common notices.
TEMPLATES = [
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


@dataclass(frozen=True)
class Template:
    """``words`` are the different words of a notice, rarest first, of which a
    block must hold ``least``; ``length`` counts them all."""

    label: str
    words: tuple[str, ...]
    length: int
    least: int

    @property
    def prefix(self) -> tuple[str, ...]:
        """Words of which a block with enough others must hold one."""
        return self.words[: len(self.words) - self.least + 1]


def _lowered(text: str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD + "+"), F.lit(0))


def _strings(values) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _holds_any(text: str, values) -> Column:
    return reduce(lambda a, b: a | b, (F.contains(F.col(text), F.lit(v)) for v in sorted(values)), F.lit(False))


def ranked_templates(documents: DataFrame, notices: list[tuple[str, str]], min_containment: float) -> list[Template]:
    """The notices with their words ordered by how many texts have each."""
    split = [(label, re.findall(_WORD + "+", notice.lower())) for label, notice in notices]
    known = sorted({word for _, words in split for word in words})
    if not known:
        return []
    held = documents.select(F.explode(F.array_intersect(_words(_lowered("text")), _strings(known))).alias("word"))
    # One row for each word of the templates.
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return [
        Template(
            label,
            tuple(sorted(set(words), key=lambda w: (counts.get(w, 0), w))),
            len(words),
            max(1, math.ceil(min_containment * len(set(words)) - 1e-9)),
        )
        for label, words in split
    ]


def _phrase_pattern(phrases: list[str]) -> str:
    """Matches the first word of each place where a phrase stands."""
    ways = []
    for phrase in phrases:
        first, *others = map(re.escape, phrase.split())
        after = "".join(rf"{_BREAK}++{word}" for word in others)
        ways.append(rf"{first}(?={after}(?!{_WORD}))")
    return rf"(?<!{_WORD})(?:{'|'.join(ways)})"


def _containment(template: Template) -> Column:
    """The largest share of a template's words that a block of ``words`` holds, 0 if under the bound."""

    def share(at: Column) -> Column:
        first = F.greatest(at - template.length + 1, F.lit(0))
        block = F.slice("words", first + 1, at + template.length - first)
        place = F.array_position(_strings(template.prefix), F.get("words", at))
        most = F.least(F.lit(len(template.words)) - place + 1, F.size(block))
        held = F.size(F.array_intersect(_strings(template.words), block))
        return F.when((most >= template.least) & (held >= template.least), held / len(template.words)).otherwise(0.0)

    places = F.filter("places", lambda at: F.array_contains(_strings(template.prefix), F.get("words", at)))
    return F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0))


def find_licenses(
    documents: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """License notices of every document, one row for each input row.

    Words are runs of letters, digits and characters beyond ASCII; A to Z count
    as lower case.  Returns doc_id, n_words, n_base (places of ``phrases``),
    first_word and last_word (the first and last such place, in words from 0; else
    null), base_labels (theirs), labels (those of notices as well) and score: the
    share of the best notice's words that a block holds, 1.0 where a phrase stands.
    Labels are sorted and joined by commas.

    A null text counts as empty.  Other columns are ignored, repeated rows are
    reported alike, and an empty table gives an empty result.
    """
    templates = ranked_templates(documents, notices, min_containment)
    pattern = F.lit(_phrase_pattern(list(phrases)))
    rare = sorted({word for template in templates for word in template.prefix})

    table = documents.select("doc_id", _lowered("text").alias("lowered")).withColumn("words", _words("lowered"))
    named = _holds_any("lowered", {phrase.split()[-1] for phrase in phrases}) & F.regexp_like("lowered", pattern)
    table = table.withColumn("parts", F.when(named, F.split("lowered", pattern, -1)))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: F.array_contains(_strings(rare), F.get("words", at)))
    likely = (F.size("words") > 0) & _holds_any("lowered", rare)
    table = table.withColumn("places", F.when(likely, places))

    found = [F.when(F.size("places") > 0, _containment(t)).otherwise(0.0) for t in templates]
    table = table.withColumn("found", F.array(*found).cast("array<double>"))
    has_base = F.col("parts").isNotNull()
    base = [F.when(has_base & F.regexp_like("lowered", F.lit(_phrase_pattern([p]))), label) for p, label in phrases.items()]

    def is_found(i: int) -> Column:
        return F.get("found", F.lit(i)) > 0

    def like_notice(i: int) -> Column:
        # Of two notices, one of which has all words of the other, the longer counts.
        longer = [j for j, t in enumerate(templates) if set(t.words) > set(templates[i].words)]
        return F.when(reduce(lambda a, j: a & ~is_found(j), longer, is_found(i)), templates[i].label)

    like = [like_notice(i) for i in range(len(templates))]

    def joined(labels: list[Column]) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels).cast("array<string>")))), ",")

    n_words = F.size("words").cast("long")
    return table.select(
        "doc_id",
        n_words.alias("n_words"),
        F.when(has_base, F.size("parts") - 1).otherwise(0).cast("long").alias("n_base"),
        F.when(has_base, F.size(_words(F.get("parts", F.lit(0))))).cast("long").alias("first_word"),
        F.when(has_base, n_words - F.size(_words(F.element_at("parts", F.lit(-1)))) - 1).alias("last_word"),
        joined(base).alias("base_labels"),
        joined([*base, *like]).alias("labels"),
        F.when(has_base, 1.0).otherwise(F.coalesce(F.array_max("found"), F.lit(0.0))).alias("score"),
    )


def scan_for_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in the documents of a folder of tables."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
