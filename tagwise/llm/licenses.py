"""Find licence notices in documents through the positions of their rarest words."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.sources.tables import read_table

#: Short notices; every place where their words stand one after the other counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Longer passages of licence texts, each with the key phrase that must be whole.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "in source and binary forms"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "redistribute it and or modify it under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
]
RARE_WORDS = 3
LEAST_SUPPORT = 0.7


@dataclass
class Posting:
    """A rare word of a passage, where it stands there, and what must stand around it."""

    word: str
    offset: int
    label: str
    passage: list[str]
    key_at: int
    key: list[str]
    base: bool


def words_of(text: Column | str) -> Column:
    """Lower-case words: letters, digits and everything beyond ASCII; empty ends of the text leave an empty word."""
    return F.split(F.lower(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def rarity(words: DataFrame, phrases: dict[str, str]) -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word in a phrase or template."""
    known = sorted({w for p in [*phrases, *(t[1] for t in TEMPLATES)] for w in p.split()})
    present = F.array_intersect("words", F.array(*map(F.lit, known)))
    # the row without a word counts the documents
    seen = words.select(F.explode(F.concat(present, F.array(F.lit("")))).alias("word")).groupBy("word").count().collect()
    count = {r["word"]: r["count"] for r in seen}
    return {w: math.log((1 + count.get("", 0)) / (1 + count.get(w, 0))) + 1 for w in known}


def postings(idf: dict[str, float], phrases: dict[str, str]) -> list[Posting]:
    """Index phrases under their rarest word, and templates under their ``RARE_WORDS`` rarest."""
    found = []
    for text, label, key, many in [*((p, n, p, 1) for p, n in phrases.items()), *((t, n, k, RARE_WORDS) for n, t, k in TEMPLATES)]:
        passage, key_words = text.split(), key.split()
        key_at = next(i for i in range(len(passage)) if passage[i : i + len(key_words)] == key_words)
        for at in sorted(range(len(passage)), key=lambda i: (-idf[passage[i]], i))[:many]:
            found.append(Posting(passage[at], at, label, passage, key_at, key_words, many == 1))
    return found


def _places(post: Posting, idf: dict[str, float]) -> Column:
    """Starts at which the words around an occurrence of the posting's word support its passage."""
    total = sum(idf[w] for w in post.passage)
    starts = F.transform(
        F.filter("rare", lambda r: (r["word"] == post.word) & (r["at"] >= post.offset + F.col("lead"))), lambda r: r["at"] - post.offset
    )
    whole = F.filter(starts, lambda s: F.slice("words", s + post.key_at + 1, len(post.key)) == F.array(*map(F.lit, post.key)))
    if post.base:
        return F.transform(whole, lambda s: F.struct(F.lit(post.label).alias("label"), s.alias("start"), F.lit(1.0).alias("support"), F.lit(True).alias("base")))
    weights = F.array(*(F.struct(F.lit(w).alias("word"), F.lit(idf[w] / total).alias("weight")) for w in post.passage))

    def support(s: Column) -> Column:
        agrees = F.zip_with(F.slice("words", s + 1, len(post.passage)), weights, lambda a, b: F.when(a == b["word"], b["weight"]).otherwise(0.0))
        return F.aggregate(agrees, F.lit(0.0), lambda x, y: x + y)

    scored = F.transform(whole, lambda s: F.struct(F.lit(post.label).alias("label"), s.alias("start"), support(s).alias("support"), F.lit(False).alias("base")))
    return F.filter(scored, lambda x: x["support"] >= LEAST_SUPPORT)


def license_places(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Add ``n_words`` and ``places`` to the documents.

    Each place has the ``label`` of a licence, ``start`` (its first word, from 0),
    ``support`` (0 to 1) and ``base``: whether it is one of the ``phrases``, all
    of whose places are found.  Other places come from longer licence texts, of
    which some words may differ but not the key phrase.

    Only the rarest words of each passage are looked up in a document; the words
    at the same distance from them are then compared.  Whole texts are read.  A
    null or empty text has no words and no places; repeated rows stay, other
    columns pass through, and ``n_words`` or ``places`` of the input are replaced.
    """
    phrases = PHRASES if phrases is None else phrases
    idf = rarity(documents.select(words_of("text").alias("words")), phrases)
    index = postings(idf, phrases)
    others = [c for c in documents.columns if c not in ("n_words", "places")]
    split = documents.select(F.struct(*others).alias("row"), words_of("text").alias("words"))
    rare_words = sorted({p.word for p in index})
    marked = F.transform("words", lambda w, i: F.when(w.isin(rare_words), F.struct(i.alias("at"), w.alias("word"))))
    lead = (F.element_at("words", 1) == "").cast("int")
    tail = ((F.size("words") > 1) & (F.element_at("words", -1) == "")).cast("int")
    rare = split.select("*", F.filter(marked, lambda m: m.isNotNull()).alias("rare"), lead.alias("lead"), (F.size("words") - lead - tail).alias("n_words"))
    found = F.when(F.size("rare") > 0, F.flatten(F.array(*(_places(p, idf) for p in index))))
    placed = rare.select("row", F.col("n_words").cast("long"), "lead", found.alias("found"))
    moved = F.transform(
        F.coalesce("found", F.array().cast("array<struct<label:string,start:int,support:double,base:boolean>>")),
        lambda p: F.struct(p["label"].alias("label"), (p["start"] - F.col("lead")).cast("long").alias("start"), p["support"].alias("support"), p["base"].alias("base")),
    )
    return placed.select("row", "n_words", F.array_distinct(moved).alias("places")).select("row.*", "n_words", "places")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and range of the exact phrases."""
    found = license_places(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = found.select("doc_id", "n_words", "places", F.filter("places", lambda p: p["base"]).alias("exact"))

    def names(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return base.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(F.col("exact")["start"]).alias("first_word"),
        F.array_max(F.col("exact")["start"]).alias("last_word"),
        names("exact").alias("base_labels"),
        names("places").alias("labels"),
        F.least(F.coalesce(F.array_max(F.col("places")["support"]), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )
