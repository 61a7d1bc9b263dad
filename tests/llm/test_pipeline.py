"""The corpus pipeline from documents to token ids on the smallest tables."""

import os
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tagwise.llm.byte_pairs import tokenizer_definition

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pipeline_gives_distinct_texts_and_their_ids(spark):
    found = corpus_pipeline.run(spark, TABLES).collect()
    given = {r.doc_id: r for r in spark.read.parquet(f"{TABLES}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    assert len({r.doc_id for r in found}) > len(given) / 3
    texts = {r.doc_id: r.decoded for r in found}
    for r in found:
        assert r.ids == tokenizer.encode(r.decoded, add_special_tokens=False).ids and r.n_tokens == len(r.ids)
        assert (r.lang, r.source) == (given[r.doc_id].lang, given[r.doc_id].source)
        assert re.search(r"[^\W\d_]", given[r.doc_id].text)
    # a document is cut only where another one has the same passage
    whole = [k for k, t in texts.items() if t == given[k].text]
    assert len(whole) > len(texts) / 2 and len({texts[k] for k in whole}) == len(whole)


def test_every_stage_but_the_last_keeps_the_columns(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet").where(F.col("doc_id") < 60)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, TABLES).columns == docs.columns
