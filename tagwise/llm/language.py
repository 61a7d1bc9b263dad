"""Language identification with character models under interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.words import slices, split_words, sums
from tagwise.sources.tables import read_table

ORDER = 4
TRAINING_DOCS = 1500
ALLOWANCE = 3.0
UNKNOWN_LETTERS = 2000  # an unseen letter is one of about so many
PREDICTION = "lang_pred string, score double, bits double, rejected boolean"


def _mix(h: np.ndarray) -> np.ndarray:
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


@dataclass
class Grams:
    """Each letter and word end of some words, with hashes of the letters before it.

    ``contexts[n]`` stands for the ``n`` letters before, never reaching past the
    start of a word; ``keys[n]`` for the same letters and the predicted one.
    ``word`` is the word that a prediction belongs to.
    """

    contexts: list[np.ndarray]
    keys: list[np.ndarray]
    word: np.ndarray

    def at(self, rows: np.ndarray) -> Grams:
        return Grams([c[rows] for c in self.contexts], [k[rows] for k in self.keys], self.word[rows])


def grams_of(words: pa.Array, order: int = ORDER) -> Grams:
    """Predictions of every word; anything but a letter ends a word."""
    text = " " + " ".join(words.to_pylist()).lower() + " "
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = code == 32
    word = np.cumsum(blank) - 1 - blank  # the blank that ends a word belongs to it
    seen = np.unique(code)
    letter = np.array([chr(c).isalpha() for c in seen])
    code = np.where(letter[np.searchsorted(seen, code)], code, np.uint64(0))
    before = [code]
    for n in range(1, order):
        shifted = np.concatenate([np.zeros(1, np.uint64), before[-1][:-1]])
        if n > 1:  # nothing is known from beyond a word's start
            shifted[before[1] == 0] = 0
            shifted[before[n - 1] == 0] = 0
        before.append(shifted)
    rows = np.flatnonzero((code != 0) | (before[1] != 0))
    contexts = [np.full(len(rows), 7, np.uint64)]
    for n in range(1, order):
        contexts.append(_mix(contexts[-1] + before[n][rows] + np.uint64(n << 32)))
    keys = [_mix(c + code[rows] + np.uint64(1 << 40)) for c in contexts]
    return Grams(contexts, keys, word[rows])


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class LetterModel:
    """Kneser-Ney probabilities of one language in sorted arrays of hashes."""

    def __init__(self, grams: Grams, counts: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        top = len(grams.keys) - 1
        for n in range(top + 1):
            if n < top:  # lower orders count the different letters that stand before a run
                rows = np.unique(grams.keys[n + 1], return_index=True)[1]
                part, weight = grams.at(rows), np.ones(len(rows))
            else:
                part, weight = grams, counts.astype(float)
            keys, first, at = np.unique(part.keys[n], return_index=True, return_inverse=True)
            count = np.bincount(at, weight)
            contexts, owner = np.unique(part.contexts[n][first], return_inverse=True)
            total, kinds = np.bincount(owner, count), np.bincount(owner)
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            spare = discount * kinds / np.maximum(total, 1e-9)
            lower = self.probability(part.at(first), n) if n else np.full(len(first), 1 / UNKNOWN_LETTERS)
            chance = np.maximum(count - discount, 0) / total[owner] + spare[owner] * lower
            self.levels.append((keys, chance, contexts, spare))

    def probability(self, grams: Grams, orders: int | None = None) -> np.ndarray:
        found = np.full(len(grams.word), 1 / UNKNOWN_LETTERS)
        for n, (keys, chance, contexts, spare) in enumerate(self.levels[:orders]):
            at, known = _find(contexts, grams.contexts[n])
            found *= np.where(known, spare[at], 1.0)
            at, known = _find(keys, grams.keys[n])
            found = np.where(known, chance[at], found)
        return found


@dataclass
class LanguageModels:
    """One letter model per language and what its own texts usually cost.

    A text is rejected if its cost under the best language exceeds the usual
    one by more than ``limit``, in units of ``spread`` that widen for short texts.
    """

    names: list[str]
    models: list[LetterModel]
    usual: np.ndarray
    spread: np.ndarray
    limit: np.ndarray

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per prediction of each text under each language, and its number of predictions."""
        words = split_words(texts)
        grams = grams_of(words.distinct, ORDER)
        at, _ = pd.factorize(grams.keys[-1])
        kinds = grams.at(np.unique(at, return_index=True)[1])
        per_word = np.zeros((len(words.distinct), len(self.names) + 1))
        for k, model in enumerate(self.models):
            per_word[:, k] = np.bincount(grams.word, -np.log2(model.probability(kinds))[at], len(per_word))
        per_word[:, -1] = np.bincount(grams.word, minlength=len(per_word))
        total = sums(per_word[words.codes], words.starts)
        return total[:, :-1] / np.maximum(total[:, -1:], 1), total[:, -1]

    def excess(self, cost: np.ndarray, size: np.ndarray, best: np.ndarray) -> np.ndarray:
        return (cost - self.usual[best]) / (self.spread[best] * (0.1 + 1 / np.sqrt(np.maximum(size, 1))))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        cost, size = self.costs(texts)
        best, rows = cost.argmin(axis=1), np.arange(len(cost))
        least, some = cost[rows, best], size > 0
        chance = 1 / np.exp2(least[:, None] - cost).clip(max=1).sum(axis=1) if len(cost) else least
        strange = self.excess(least, size, best) > self.limit[best]
        names = pa.array(self.names + ["und"]).take(pa.array(np.where(some, best, len(self.names))))
        columns = [names, pa.array(np.where(some, chance, 0.0)), pa.array(np.where(some, least, 0.0)), pa.array(strange | ~some)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits", "rejected"])


def _train_one(texts: pa.Array) -> LetterModel:
    words = split_words(texts)
    grams = grams_of(words.distinct, ORDER)
    counts = np.bincount(words.codes, minlength=len(words.distinct))[grams.word]
    keys, first, at = np.unique(grams.keys[-1], return_index=True, return_inverse=True)
    return LetterModel(grams.at(first), np.bincount(at, counts))


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModels:
    """Fit one model per value of ``lang`` from whole texts.

    ``labelled`` has ``doc_id, text, lang``; rows where one is null are left
    out.  About ``docs_per_language`` texts of each language are read, chosen by
    a hash of ``doc_id``, so that the fit takes the same time for any corpus.
    Every fourth one is held back to learn what clean text of its language costs;
    the rejection limit is ``ALLOWANCE`` times the highest excess seen there.
    """
    rows = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = rows.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = rows.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "doc_id", "text").toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    langs, names, models, held = sample["lang"].to_numpy(), [], [], []
    for name in sorted(set(langs)):
        rows_of = np.flatnonzero(langs == name)
        own = sample["text"].take(pa.array(rows_of))
        back = np.arange(len(own)) % 4 == 3
        model = _train_one(own.filter(pa.array(~back)))
        if model.levels[0][0].size:
            names, models, held = [*names, name], [*models, model], [*held, own.filter(pa.array(back if back.any() else ~back))]
    found = LanguageModels(names, models, np.zeros(len(names)), np.ones(len(names)), np.full(len(names), np.inf))
    for k, own in enumerate(held):
        cost, size = found.costs(own)
        cost, size = cost[size > 0, k], size[size > 0]
        if len(cost):
            found.usual[k] = np.average(cost, weights=size)
            found.spread[k] = max(0.2, np.sqrt(np.average((cost - found.usual[k]) ** 2 * size)))
            found.limit[k] = ALLOWANCE * max(1.0, found.excess(cost, size, np.full(len(cost), k)).max())
    return found


def language_of(spark: SparkSession, models: LanguageModels, text: Column | str) -> Column:
    """A struct with ``lang_pred, score, bits, rejected`` for each text.

    ``lang_pred`` is the language whose model needs the fewest bits per letter;
    ``score`` its share of ``2^-bits`` among all languages; ``rejected`` tells
    that no learned language explains the text.  A null, an empty text or one
    without a letter gives ``und``, score 0 and ``rejected``.  Whole texts are
    read, the same word is scored once per batch, and equal texts get equal
    results.  Without a learned language every text is ``und``.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        if not known.names:
            rows = [{"lang_pred": "und", "score": 0.0, "bits": 0.0, "rejected": True}] * len(texts)
            return pa.array(rows, pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("bits", pa.float64()), ("rejected", pa.bool_())]))
        parts = [known.predict(part) for part in slices(texts, 2 << 20)]
        return pa.concat_arrays(parts) if parts else known.predict(pa.array([], pa.large_string()))

    return predict(text)


def in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose text one of the languages labelled in ``lang`` explains; the others go."""
    found = language_of(documents.sparkSession, train(documents), "text")
    rows = documents.withColumn("_found", found).where("NOT _found.rejected")
    return rows.select(documents.columns)


def in_held_out_fold(doc_id: Column | str) -> Column:
    """A fifth of all documents, told by the CRC-32 of the id's decimal text, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    models = train(documents.where(~in_held_out_fold("doc_id")))
    found = documents.select("doc_id", in_held_out_fold("doc_id").alias("held_out"), language_of(spark, models, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score", "found.bits", "found.rejected")
