"""Sensitive words in comments: find and mask them before comments are shown."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def clean_words(words: Iterable[str | None]) -> tuple[str, ...]:
    """Distinct entries without space around them, A-Z in lower case."""
    return tuple(sorted({w.strip().translate(_SMALL) for w in words if w and w.strip()}))


def read_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """A word list from a text file with one word per line.  The list has to fit each worker's memory."""
    return clean_words(r["value"] for r in spark.read.text(path).toLocalIterator())


@lru_cache(maxsize=2)
def _automaton(words: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for w in words:
        found.add_word(w, w)
    found.make_automaton()
    return found


def screen_text(text: str, words: tuple[str, ...]) -> tuple[list[str], str] | None:
    """The listed words that stand in a text and the text with all of them masked, or None.

    One pass over the text finds every word, also inside longer words and
    overlapping ones, however long the list is.
    """
    masked, found, done = None, set(), 0
    for end, word in sorted(_automaton(words).iter(text.translate(_SMALL)), key=lambda f: f[0] - len(f[1])):
        masked = masked or list(text)
        start = max(done, end + 1 - len(word))
        if end >= start:
            masked[start : end + 1] = "*" * (end + 1 - start)
            done = end + 1
        found.add(word)
    return (sorted(found), "".join(masked)) if masked else None


def screen_comments(comments: DataFrame, words: Iterable[str]) -> DataFrame:
    """The comments that contain a listed word: id, order_id, user_id, the words and the masked comment."""
    listed = comments.sparkSession.sparkContext.broadcast(clean_words(words))

    @F.arrow_udf("words array<string>, masked_comment string")
    def screen(texts: pa.Array) -> pa.Array:
        found = [screen_text(t, listed.value) if t and listed.value else None for t in texts.to_pylist()]
        rows = [f and {"words": f[0], "masked_comment": f[1]} for f in found]
        return pa.array(rows, pa.struct([("words", pa.list_(pa.string())), ("masked_comment", pa.string())]))

    screened = comments.select("id", "order_id", "user_id", screen("user_comment").alias("s"))
    return screened.filter(F.col("s").isNotNull()).select("id", "order_id", "user_id", "s.words", "s.masked_comment")
