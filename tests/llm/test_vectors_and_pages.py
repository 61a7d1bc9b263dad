"""Vector operators against brute force, and page extraction on composed pages."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagwise.llm.page_text import blocks_of, composed_page, main_text, train
from tagwise.llm.vector_dedup import vector_links
from tagwise.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int = 90) -> list[tuple]:
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 16))
    rows = [(k, (centers[k % 6] + 0.25 * rng.normal(size=16)).astype("f4").tolist(), k % 2) for k in range(n)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, rows[0][1]]
    return rows + [(n + k, e, 0) for k, e in enumerate(odd)] + [(n + 9, rows[0][1], None)]


def test_links_equal_all_cosines(spark):
    rows = vectors()
    good = {k: (np.array(e, float), c) for k, e, c in rows if k < 90 or k == 94}
    linked = {k: {j for j, (b, d) in good.items() if j != k and c == d and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)} for k, (a, c) in good.items()}
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, SCHEMA), tile_rows=20).collect()}
    assert sum(map(len, linked.values())) > 0 and len(found) == len(rows)
    for k, r in found.items():
        reach, new = {k}, {k}
        while new := {j for i in new for j in linked.get(i, ())} - reach:
            reach |= new
        assert (r.n_links, r.component_id, r.kept) == (len(linked.get(k, ())), min(reach), k == min(reach))
    assert vector_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_top_products_equal_full_sort(spark):
    rows = vectors()
    whole = {k: np.floor(256 * np.array(e, float)).astype(int) for k, e, _ in rows if e and None not in e and not np.isnan(e).any()}
    found = top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=3, query_block=4).orderBy("query_id", "rank").collect()
    want = [(q, r + 1, -x[1], x[0]) for q in sorted(whole) if q % 10 == 0 for r, x in enumerate(sorted(((int(whole[q] @ v), -k) for k, v in whole.items() if k != q), reverse=True)[:3])]
    assert [tuple(r) for r in found] == want
    assert top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_unclosed_tags_scripts_and_references():
    page = '<body><nav><a href="/x">menu</a></nav><script>var t="</p>";</script><article><p>a &amp; <b>b<br><p> c\n d</article>'
    assert [b.text for b in blocks_of(page)] == ["menu", "a & b", "c d"]
    assert blocks_of("") == []


def test_text_after_icons_stays():
    icons = ['<svg class="i"/>', '<svg data-t="a>b" />', "<svg-icon></svg-icon>", "<svg><title>no</title><path d='M0'/><text>no</text></svg>", "<svg><foreignObject><p>no</p></foreignObject></svg>", "<svg class=i>"]
    for icon in icons:
        page = f"<h1>head</h1>{icon}<p>first</p><p>second</p><svg><path/></svg><p>last</p>"
        assert [b.text for b in blocks_of(page)] == ["head", "first", "second", "last"], icon


@pytest.mark.parametrize("part", ["<b ", "<svg ", "<script ", "<div>a", "<div></p>", "<!--", '<a href="', "<svg><foreignObject>", "<svg><!--", "<x ='"])
def test_damaged_pages_take_no_longer(part):
    began = time.process_time()
    blocks = blocks_of("<p>first</p>" + part * (1_000_000 // len(part)))
    assert blocks[0].text == "first" and time.process_time() - began < 20


def test_articles_without_telling_names(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["river", "stone", "light", "walked", "under", "green"]) for _ in range(rng.randint(3, 60))) for _ in range(200)]
    labeller = train(spark.createDataFrame([(k, composed_page(texts, rng)[0]) for k in range(40)] + [(None, "x"), (3, "again")], "page_id long, html string"))
    body = [" ".join(["green", "river"] * 20) for _ in range(6)]
    page = "<div><a href='/'>light</a></div><div><a href='/n'>stone</a></div><div>" + "".join(f"<p>{t}</p>" for t in body) + "</div><div>under stone</div>"
    table = "<table><tr>" + page.replace("<div>", "<td>").replace("</div>", "</td>") + "</tr></table>"
    assert labeller.main_text([page, table]) == ["\n".join(body)] * 2
    right = total = 0
    for _ in range(60):
        page, wanted = composed_page(texts, rng, plain=True)
        found = set(labeller.main_text([page])[0].split("\n"))
        right += sum((b.text in found) == w for b, w in zip(blocks_of(page), wanted, strict=True))
        total += len(wanted)
    assert right / total >= 0.9


def test_main_text_of_unseen_pages(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["river", "stone", "light", "walked", "under", "green"]) for _ in range(rng.randint(3, 40))) for _ in range(200)]
    pages = spark.createDataFrame([(k, composed_page(texts, rng, plain=False)[0]) for k in range(40)], "page_id long, html string")
    labeller, right, total = train(pages), 0, 0
    composed = [composed_page(texts, rng, plain=False) for _ in range(60)]
    rows = spark.createDataFrame([(k, p) for k, (p, _) in enumerate(composed)] + [(60, None)], "k int, html string")
    for r in rows.select("k", main_text(spark, labeller, "html").alias("text")).collect():
        want = [b.text for b, w in zip(blocks_of(composed[r.k][0]), composed[r.k][1], strict=True) if w] if r.k < 60 else []
        right, total = right + (r.text == "\n".join(want)), total + 1
    assert right / total >= 0.9
