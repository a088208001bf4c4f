"""License notices by an exact set-similarity join of runs of words with notice templates.

A run of words matches a template when it holds at least ``threshold`` of the template's distinct
words.  Template words are ordered by how many documents hold them, rarest first.  A
matching block must hold one of a template's first few words (prefix filter), enough
template words altogether (length filter), and enough of them behind the first common one
(positional filter).  Blocks overlap, so each run lies in one; what passes is compared in
full, so no match is lost.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

from beatline.llm.texts import lower_ascii, stored, whole_text

THRESHOLD = 0.8
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license wherever they stand, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening or summary sentences by which common licenses are applied, with the license's label
# and the words that tell it from others; a match must hold these.
TEMPLATES = [
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "general public"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
     "general public"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
     "lesser"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License",
     "library"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc nd"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
]


def words_of(text: Column) -> Column:
    """Words of a text in lower case: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(F.regexp_replace(text, NO_WORD, " "), " "), lambda w: w != "")


def template_words(templates: list[tuple[str, str, str]]) -> list[tuple[str, list[str], list[str]]]:
    """Label, words in order and telling words of each template."""
    return [(label, [w for w in re.split(NO_WORD, text.lower()) if w], own.split()) for label, text, own in templates]


def by_frequency(docs: DataFrame, words: list[str], text_col: str) -> list[str]:
    """The given words, those in the fewest documents first; words in equally many by code point."""
    held = docs.select(F.explode(F.array_intersect(F.lit(words), words_of(lower_ascii(whole_text(text_col))))).alias("word"))
    count = dict(held.groupBy("word").count().collect())  # a row for each template word at most
    return sorted(words, key=lambda w: (count.get(w, 0), w))


def phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    """Places of the phrases among the words of a text in lower case: how many, first, last, and their labels."""
    joined = F.concat(F.lit(" "), F.array_join(words_of(text), " "), F.lit(" "))
    pattern = "(?<= )(" + "|".join(phrases) + ")(?= )"
    between, found = F.split(joined, pattern), F.regexp_extract_all(joined, F.lit(pattern), F.lit(1))
    spaces = lambda part: F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))
    labels = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    last_phrase = spaces(F.element_at(found, -1)) + 1
    total = spaces(joined) - 1
    return F.when(F.size(found) > 0, F.struct(
        F.size(found).cast("long").alias("places"),
        (spaces(between[0]) - 1).cast("long").alias("first_word"),
        (total - (spaces(F.element_at(between, -1)) - 1) - last_phrase).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(found, lambda p: labels[p]))).alias("labels")))


def words_in_order(words: Column, phrase: Column) -> Column:
    """How many words of ``phrase`` stand in ``words`` in the same order (longest common subsequence)."""
    def after(best: Column, word: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(phrase)), F.array(F.lit(0)), lambda row, at: F.concat(row, F.array(F.greatest(
            F.element_at(row, -1), F.element_at(best, at + 1),
            F.element_at(best, at) + (F.element_at(phrase, at) == word).cast("int")))))
    return F.element_at(F.aggregate(words, F.array_repeat(F.lit(0), F.size(phrase) + 1), after), -1)


def runs() -> Column:
    """The shortest runs of words that match a template: ``start``, ``end`` and the words ``held``.

    A run has at most half as many words again as its template, and enough of them in the
    template's order.
    """
    words, template = F.col("words"), F.col("template")
    reach = F.ceil(1.5 * F.size("phrase")).cast("int")

    def run(start: Column) -> Column:
        window = F.slice(words, start, reach)
        held = F.array_intersect(template, window)
        last = F.array_max(F.transform(held, lambda w: F.array_position(window, w)))
        return F.struct(start.alias("start"), (start + last - 1).alias("end"), held.alias("held"))

    starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(template, F.element_at(words, i)))
    passing = F.filter(F.transform(starts, run), lambda m: (F.size(m["held"]) >= F.col("needed")) & (F.size(F.array_except("own", m["held"])) == 0)
                       & (words_in_order(F.slice(words, m["start"], m["end"] - m["start"] + 1), F.col("phrase")) >= F.col("needed")))
    return F.filter(passing, lambda m: ~F.exists(passing, lambda o: (
        (o["start"] > m["start"]) & (o["end"] <= m["end"]) & (F.size(o["held"]) >= F.size(m["held"])))))


def license_notices(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None, phrases: dict[str, str] | None = None,
                    threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses each document names.

    Returns ``doc_id``, ``n_words``, ``base`` (places of the phrases: ``places``,
    ``first_word``, ``last_word``, ``labels``; null if there are none), ``notices`` (sorted
    labels of the templates it matches) and ``containment`` (the highest share of a template's
    words that a match holds, else 0).  A match is a run of words, across lines, of at most one
    and a half times its template's length, with as many words in the template's order.  It is left out only where a longer match covers
    the same words.  Null texts count as empty; rows that repeat an id count one by one.  An empty table gives an empty result; other columns are ignored.
    """
    wanted = template_words(templates or TEMPLATES)
    order = by_frequency(docs, sorted({w for _, words, _ in wanted for w in words}), text_col)
    place = {w: i for i, w in enumerate(order)}
    index = []  # each template under the words of which a match must hold one
    for label, phrase, own in wanted:
        words = sorted(set(phrase), key=place.get)
        needed = math.ceil(threshold * len(words) - 1e-9)
        index += [(w, at, label, words, needed, own, phrase) for at, w in enumerate(words[:len(words) - needed + 1])]
    prefixes = docs.sparkSession.createDataFrame(index, "word string, at int, label string, template array<string>, needed int, own array<string>, phrase array<string>")
    first_words, fewest = F.lit(sorted({row[0] for row in index})), min(row[4] for row in index)

    reach = max(math.ceil(1.5 * len(phrase)) for _, phrase, _ in wanted)
    text, words = lower_ascii(whole_text(text_col)), F.col("words")
    known = lambda block: F.array_intersect(F.lit(order), block)
    blocks = F.filter(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(words) - 1) / reach).cast("int")), lambda n: F.struct(
            n.alias("block"), F.slice(words, n * reach + 1, F.lit(2 * reach)).alias("words"))),
        lambda b: F.arrays_overlap(b["words"], first_words) & (F.size(known(b["words"])) >= fewest))
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"))
        .withColumn("words", words_of(F.col("text")))
        .select("row", "doc_id", F.size(words).cast("long").alias("n_words"),
                F.when(F.contains("text", F.lit("license")), phrase_places(F.col("text"), phrases or PHRASES)).alias("base"),
                F.when(F.arrays_overlap(words, first_words), blocks).alias("blocks")))

    held = scanned.select("row", F.explode("blocks").alias("b")).select("row", "b.*").withColumn("held", known(F.col("words")))
    candidates = (
        held.select("row", "block", "words", "held", F.posexplode("held").alias("held_at", "word"))
        .join(F.broadcast(prefixes), "word")  # a few rows for each template
        .where(F.least(F.size("held") - F.col("held_at"), F.size("template") - F.col("at")) >= F.col("needed"))
        .where("size(array_intersect(held, template)) >= needed AND size(array_except(own, held)) = 0")
        .select("row", "block", "words", "label", "template", "needed", "own", "phrase").distinct())
    matches = stored(
        candidates.select("row", "block", "label", "template", F.explode(runs()).alias("run"))
        .where(F.col("run.start") <= reach)  # later ones belong to the next block
        .select("row", "block", "label", (F.col("block") * reach + F.col("run.start")).alias("start"),
                (F.col("block") * reach + F.col("run.end")).alias("end"), "run.held",
                (F.size("run.held") / F.size("template")).alias("share")))
    longer = matches.select(F.col("row").alias("_row"), F.explode(F.array(F.col("block"), F.col("block") + 1)).alias("_block"),
                            F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("held").alias("_held"))
    alone = matches.join(
        longer, (F.col("row") == F.col("_row")) & (F.col("block") == F.col("_block")) & (F.col("_start") <= F.col("start"))
        & (F.col("end") <= F.col("_end")) & (F.size("held") < F.size("_held")) & (F.size(F.array_except("held", "_held")) == 0), "left_anti")
    notices = alone.groupBy("row").agg(F.array_sort(F.collect_set("label")).alias("notices"), F.max("share").alias("containment"))
    return scanned.join(notices, "row", "left").select(
        "doc_id", "n_words", "base", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"))
