"""License notices in documents, found by set containment.

A block of text is a run of as many words as a template has. It matches where it holds
enough of the template's different words. Three filters spare most comparisons and lose
no match:

* Prefix: order a template's words from the rarest in the corpus to the most frequent. A
  block may lack ``n - needed`` of them, so it has at least one of the first
  ``n - needed + 1``. Texts with none of these are left alone.
* Length: a text needs at least ``needed`` words.
* Position: a block that begins with one of the template's words must hold ``needed`` of
  them before it ends. (Blocks that begin with another word hold no more than the next one.)

Everything is built from DataFrame functions, and runs within Spark's JVM. Documents are
never shuffled; only the frequencies of the templates' own words are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents


@dataclass(frozen=True)
class Template:
    """``percent``: share of the different words that a block must hold; ``in_order``: exactly these words in a row."""

    label: str
    text: str
    percent: int = 90
    in_order: bool = False


#: Short marks that count only word for word.
MARKS = [
    Template("cc-by", "cc by", 100, True),
    Template("gpl", "general public license", 100, True),
    Template("reserved", "all rights reserved", 100, True),
]

#: Sentences by which works and files state their license.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    Template("cc0", "has waived all copyright and related or neighboring rights to this work"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
]

#: The only character beyond ASCII that has a lower-case form of one ASCII letter, and one that has none.
_KELVIN, _KRA = "\u212A", "\u0138"


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and any character beyond ASCII. Null has none."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(_KELVIN), F.lit(_KRA)))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _rarest_first(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Each template word's place when ordered by how many documents hold it; one small row per word."""
    known = F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")
    # The outer form adds no filter, which would split the texts a second time.
    counts = dict(docs.select(F.explode_outer(known).alias("word")).groupBy("word").count().collect())
    return {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """The array ``use(value)``, with ``value`` worked out once however often it is used."""
    return F.flatten(F.transform(F.array(value), use))


def _literal(template: Template, order: dict[str, int]) -> tuple[Column, list[str]]:
    """A template as a constant row, and the words of which each matching block has one."""
    sequence = template.text.split()
    different = sorted(set(sequence), key=order.__getitem__)
    needed = -(-template.percent * len(different) // 100)
    prefix = different[:len(different) - needed + 1]
    return F.struct(
        F.lit(template.label).alias("label"), F.lit(len(sequence)).alias("length"), F.lit(needed).alias("needed"),
        F.lit(template.in_order).alias("in_order"), F.array(*map(F.lit, sequence)).alias("sequence"),
        F.array(*map(F.lit, different)).alias("words"), F.array(*map(F.lit, prefix)).alias("prefix")), prefix


def _blocks(t: Column) -> Column:
    """Blocks of a text's ``words`` that match template ``t``."""
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1),
                      lambda i: F.array_contains(t["words"], F.get("words", i)))

    def matches(at: Column) -> Column:
        ends = F.transform(at, lambda first, k: F.struct(
            first.alias("first"), F.get(at, k + t["needed"] - 1).alias("needed_at")))
        close = F.filter(ends, lambda b: b["needed_at"] < b["first"] + t["length"])
        blocks = F.transform(close, lambda b: F.struct(
            b["first"].alias("first"), F.slice("words", b["first"] + 1, t["length"]).alias("words")))
        compared = F.transform(blocks, lambda b: F.struct(
            t["label"].alias("label"), b["first"].alias("first_word"), F.size(b["words"]).alias("n_words"),
            (t["in_order"] & (b["words"] == t["sequence"])).alias("in_order"),
            F.size(F.array_intersect(b["words"], t["words"])).alias("held"), F.size(t["words"]).alias("of")))
        return F.filter(compared, lambda b: (b["held"] >= t["needed"]) & (b["in_order"] | ~t["in_order"]))

    return _with(places, matches)


def license_blocks(docs: DataFrame, templates: list[Template], text_column: str = "text") -> DataFrame:
    """Add to each document ``n_words`` and ``blocks``, the runs of words in its text that match a template.

    A block has its label, ``first_word`` (counted from 0), ``n_words``, ``in_order`` (its
    template asks for the exact words), and how many (``held``) of the template's different
    words (``of``) it has. A null or empty text has no words and no blocks. Each of several
    equal rows gets its own answer. All columns of ``docs`` stay, but for any already named
    ``n_words`` or ``blocks``, which the new ones replace.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "blocks")]
    read = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
                       words(F.col(f"`{text_column}`")).alias("words"))
    order = _rarest_first(read, sorted({w for t in templates for w in t.text.split()}))
    literals, prefixes = zip(*(_literal(t, order) for t in templates))
    rare = F.array(*map(F.lit, sorted({w for prefix in prefixes for w in prefix})))

    def possible(found: Column) -> Column:
        return F.filter(F.array(*literals), lambda t: F.arrays_overlap(found, t["prefix"])
                        & (F.size("words") >= t["needed"]))
    blocks = F.flatten(F.transform(_with(F.array_intersect(rare, "words"), possible), _blocks))
    return (read.withColumn("blocks", blocks)
            .select(*(F.col("row").getField(c).alias(c) for c in kept), F.size("words").alias("n_words"), "blocks"))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, and where its exact marks stand."""
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    marks = F.filter("blocks", lambda b: b["in_order"])
    first = F.transform("marks", lambda b: b["first_word"].cast("bigint"))

    def labels(blocks: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")
    return license_blocks(docs, MARKS + NOTICES).withColumn("marks", marks).select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size("marks").cast("bigint").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        labels("marks").alias("base_labels"), labels("blocks").alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["held"] / b["of"])), F.lit(0.0)).alias("score"))
