"""Main text of web pages: a two-way LSTM labels every block in the context of the whole page."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.sources.tables import read_table

TRAINING_PAGES = 150
PATH_SLOTS, WORD_SLOTS, HIDDEN = 160, 24, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 3

#: Every alternative runs to the end of the page where its own end is missing, so no stretch is read again and again.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|title)(?=[\s/>])[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>=]++|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_PARAGRAPH = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}
#: Tags that cannot stand in a drawing: where one follows, the drawing was left open and ends.
_NOT_DRAWN = set(
    "p div span h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tr td th article section main header footer aside nav form button label figure "
    "blockquote pre code em strong b i u s small sub sup br hr img body html".split()
)

#: Containers of main text and of everything else, to compose training pages.
MAIN = ["article", "main", "article|post", "div|content", "div|article-body", "div|post-content", "section|story", "div|entry-content", "div|main-text"]
OTHER = [
    "nav", "nav|menu", "ul|menu", "header", "header|site-header", "div|header", "footer", "div|footer", "aside", "aside|sidebar", "div|sidebar", "div|ad",
    "div|advert", "div|ads-banner", "div|cookie-notice", "div|notice", "div|newsletter", "form", "form|search", "section|comments", "div|comments", "div|comment",
    "div|related", "div|share-buttons", "div|breadcrumb", "div|popup", "aside|promo",
]


class _Slots(dict):
    """The slot of each word, worked out when first asked for."""

    def __init__(self, slots: int):
        self.slots = slots

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = crc32(word.encode("utf-8", "replace")) % self.slots
        return found


_path_slots, _word_slots = _Slots(PATH_SLOTS), _Slots(WORD_SLOTS)


class Block:
    """Text between two block-level tags, with the hashed names of all elements around it."""

    __slots__ = ("text", "path", "linked")

    def __init__(self, text: str, path: np.ndarray, linked: float):
        self.text, self.path, self.linked = text, path, linked


class _Path:
    """The open elements at a place of the page.  However deep they nest, each tag costs the same."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, list[int]]] = []
        self.open: Counter[str] = Counter()
        self.names = np.zeros(PATH_SLOTS, np.int32)

    def enter(self, tag: str, attributes: str) -> None:
        if tag in _CLOSES_PARAGRAPH and self.tags and self.tags[-1][0] == tag:
            self._leave_last()
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
        slots = [_path_slots["<" + tag], *(_path_slots[w.lower()] for w in _PARTS.findall(names))]
        self.tags.append((tag, slots))
        self.open[tag] += 1
        for k in slots:
            self.names[k] += 1

    def leave(self, tag: str) -> None:
        """Close the innermost element of that name and all inside it; without one, nothing happens."""
        while self.open[tag] and self._leave_last() != tag:
            pass

    def _leave_last(self) -> str:
        tag, slots = self.tags.pop()
        self.open[tag] -= 1
        for k in slots:
            self.names[k] -= 1
        return tag


def blocks_of(page: str) -> list[Block]:
    """Blocks with text in page order; tags may be left open or closed twice, and drawings have no text."""
    blocks: list[Block] = []
    path, parts = _Path(), []
    link = linked = at = 0
    drawing = foreign = False
    last_foreign = max(page.rfind("</foreignObject"), page.rfind("</foreignobject"))

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, path.names > 0, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at and not drawing:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * (link > 0)
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if foreign:
            foreign = not (m[2] and tag == "foreignobject")
            continue
        if tag == "svg":
            drawing = not m[2] and not m[4].endswith("/")
            continue
        if drawing and tag not in _NOT_DRAWN:
            foreign = tag == "foreignobject" and not m[2] and at <= last_foreign
            continue
        drawing = False
        if tag in _INLINE:
            if tag == "a":
                link = 0 if m[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            path.leave(tag)
        elif tag not in _VOID and not m[4].endswith("/"):
            path.enter(tag, m[4])
    if not drawing:
        parts.append(page[at:])
    close()
    return blocks


def inputs_of(blocks: list[Block]) -> np.ndarray:
    """Per block: hashed names of its path, hashed words, length and share of links."""
    found = np.zeros((len(blocks), INPUTS), np.float32)
    for row, b in zip(found, blocks, strict=True):
        row[:PATH_SLOTS] = b.path
        words = b.text.split()
        row[PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(list(map(_word_slots.__getitem__, words)), minlength=WORD_SLOTS) / len(words)
        row[-3:] = np.log1p(len(b.text)) / 8, b.linked, 1
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over the blocks of a page, with one output per block."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.1, (2 * HIDDEN, 1)), "direct": rng.normal(0, 0.1, (INPUTS, 1))}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            self.weights[f"{way}_own"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, x: np.ndarray, there: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        driven = x @ self.weights[f"{way}_in"]
        for t in range(len(x)) if way == "forth" else range(len(x) - 1, -1, -1):
            z = driven[t] + h @ self.weights[f"{way}_own"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, mask = np.tanh(z[:, 3 * HIDDEN :]), there[t][:, None]
            before_h, before_c = h, c
            c = (f * before_c + i * g) * mask
            h = o * np.tanh(c) * mask
            states[t] = h
            if learning:
                steps.append((t, i, f, o, g, before_h, before_c, c, mask))
        return states, steps

    def scores(self, x: np.ndarray, there: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, dict]:
        """Log odds that blocks are main text; ``x`` is (block, page, input), ``there`` marks real blocks."""
        runs = {way: self._run(way, x, there, learning) for way in ("forth", "back")}
        both = np.concatenate([runs["forth"][0], runs["back"][0]], axis=2)
        return (both @ self.weights["out"] + x @ self.weights["direct"])[:, :, 0], both, runs

    def gradients(self, x: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        odds, both, runs = self.scores(x, there, learning=True)
        error = ((_sigmoid(odds) - wanted) * there / there.sum())[:, :, None].astype(np.float32)
        found = {"out": np.einsum("tbh,tbo->ho", both, error), "direct": np.einsum("tbi,tbo->io", x, error)}
        for way, part in (("forth", slice(0, HIDDEN)), ("back", slice(HIDDEN, None))):
            own = self.weights[f"{way}_own"]
            d_own, d_z = np.zeros_like(own), np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, before_h, before_c, c, mask in reversed(runs[way][1]):
                d_h = (d_h + error[t] @ self.weights["out"][part].T) * mask
                top = np.tanh(c)
                d_c = (d_c + d_h * o * (1 - top**2)) * mask
                d_z[t] = np.concatenate([d_c * g * i * (1 - i), d_c * before_c * f * (1 - f), d_h * top * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
                d_own += before_h.T @ d_z[t]
                d_h, d_c = d_z[t] @ own.T, d_c * f
            found |= {f"{way}_own": d_own, f"{way}_in": np.einsum("tbi,tbz->iz", x, d_z)}
        return found

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 12, batch: int = 32, rate: float = 0.03) -> None:
        """Adam over batches of pages, with shrinking steps and in an order that is the same every time."""
        rng, step = random.Random(3), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for done in range(rounds):
            pace = rate * (1 - done / rounds)
            rng.shuffle(pages)
            for at in range(0, len(pages), batch):
                part = pages[at : at + batch]
                x, there = _padded([p for p, _ in part])
                wanted = np.zeros(there.shape, np.float32)
                for k, (_, w) in enumerate(part):
                    wanted[: len(w), k] = w
                step += 1
                for name, d in self.gradients(x, there, wanted).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * d
                    square[name] = 0.99 * square[name] + 0.01 * d**2
                    self.weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)

    def main_text(self, pages: list[str]) -> list[str]:
        split = [blocks_of(p) for p in pages]
        texts = [""] * len(pages)
        order = sorted((k for k in range(len(pages)) if split[k]), key=lambda k: len(split[k]))
        while order:  # pages of like length together, few of the very long ones
            most = max(1, min(64, 20_000 // len(split[order[-1]])))
            part, order = order[-most:], order[:-most]
            odds = self.scores(*_padded([inputs_of(split[k]) for k in part]))[0]
            for column, k in enumerate(part):
                texts[k] = "\n".join(b.text for b, o in zip(split[k], odds[:, column], strict=False) if o > 0)
        return texts


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for k, p in enumerate(pages):
        x[: len(p), k], there[: len(p), k] = p, 1
    return x, there


def _element(name: str, inner: str) -> str:
    tag, _, names = name.partition("|")
    return f'<{tag} class="{names}">{inner}</{tag}>' if names else f"<{tag}>{inner}</{tag}>"


def _plain_name(rng: random.Random) -> str:
    """A container whose name says nothing about its text."""
    return rng.choice(["div", "div", "section", "div|" + "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 8)))])


def composed_page(texts: list[str], rng: random.Random, plain: bool | None = None) -> tuple[str, list[bool]]:
    """A page with the given texts in main and other containers, and which of its blocks are main text.

    On a ``plain`` page (by default every third) the main container has no telling name, and most
    others have none either: longer texts without links, and what stands between them, are main text.
    """
    wanted: list[bool] = []
    plain = rng.random() < 0.35 if plain is None else plain
    table = plain and rng.random() < 0.4  # laid out as a table

    def start_of(text: str) -> str:
        return " ".join(text.split()[: rng.randint(1, 12)])

    def filled(main: bool, most: int) -> str:
        named = not plain or (not main and rng.random() < 0.4)
        name = rng.choice(MAIN if main else OTHER) if named else "td" if table else _plain_name(rng)
        inner = []
        if not main and rng.random() < 0.3:  # bare text, like a line of links or a copyright
            wanted.append(False)
            text = html.escape(start_of(rng.choice(texts)))
            return _element(name, f'<a href="/">{text}</a>' if rng.random() < 0.5 else text)
        for k in range(rng.randint(3 if main and plain else 1, most)):
            tag = ("h1" if k == 0 and rng.random() < 0.6 else rng.choice(["p", "p", "p", "h2", "blockquote", "li"])) if main else rng.choice(["p", "li", "div", "span", "h3"])
            text = rng.choice(texts)
            if main and plain:
                text = start_of(text) if tag[0] == "h" else max(text, *rng.choices(texts, k=4), key=len)
            elif not main and (not named or rng.random() < 0.8):
                text = start_of(text)
            text = html.escape(text)
            inner.append(f'<{tag}><a href="/">{text}</a></{tag}>' if not main and rng.random() < 0.5 else f"<{tag}>{text}</{tag}>\n")
            wanted.append(main)
            if tag == "span":
                inner[-1] = f"<div>{inner[-1]}</div>"
        return _element(name, "".join(inner))

    page = [filled(False, 6) for _ in range(rng.randint(0, 4))]
    body = filled(True, 12)
    if rng.random() < 0.3:  # something else inside the main container
        end = body.rindex("</")
        body = body[:end] + filled(False, 3) + body[end:]
    page += [body, *(filled(False, 6) for _ in range(rng.randint(0, 4)))]
    inner = "".join(page)
    return f"<html><body><table><tr>{inner}</tr></table></body></html>" if table else f"<html><body>{inner}</body></html>", wanted


def fitted(texts: list[str], composed: int = 1200) -> Labeller:
    """A labeller fitted on pages composed from the given texts."""
    rng, known = random.Random(5), []
    for _ in range(composed):
        page, wanted = composed_page(texts, rng)
        blocks = blocks_of(page)
        if len(blocks) == len(wanted):
            known.append((inputs_of(blocks), np.array(wanted, np.float32)))
    labeller = Labeller()
    labeller.fit(known)
    return labeller


def train(pages: DataFrame, sample: int = TRAINING_PAGES) -> Labeller:
    """Fit the labeller on pages composed from the texts of ``sample`` pages.

    The sample, chosen by a hash of ``page_id``, lends its words; what is main
    text follows from the containers that the texts are put in, under the usual
    names of articles, menus, notices, adverts, comments and the like, or under
    none.  Ids are drawn first, so only the chosen pages travel.
    """
    ids = pages.where("page_id IS NOT NULL AND html IS NOT NULL").select("page_id").distinct()
    chosen = [r.page_id for r in ids.orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()]
    rows = pages.where(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id").collect()
    return fitted([b.text for r in rows for b in blocks_of(r["html"])] or ["text"])


def main_text(spark: SparkSession, labeller: Labeller, page: Column | str) -> Column:
    """The main text of whole pages, one line per block; empty for null, empty and text-free pages.

    Character references are decoded and white space inside a block becomes one
    blank.  Scripts, styles and comments in the markup are never text.
    """
    shared = spark.sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        found: list[str] = []
        for at in range(0, len(pages), 256):
            found += shared.value.main_text([p or "" for p in pages.slice(at, 256).to_pylist()])
        return pa.array(found, pa.string())

    return texts(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its number of characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", main_text(spark, train(pages), "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
