"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import ctypes
import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.byte_pairs import encoded_documents, tokenizer_definition
from tagwise.llm.language import in_known_languages
from tagwise.llm.mixing import mixed_documents
from tagwise.llm.near_duplicates import one_of_each_group
from tagwise.llm.repeats import cut_repeats
from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table


BATCH_BYTES = "2m"


def _save_memory(spark: SparkSession) -> None:
    """Hand texts to Python a few MB at a time, and return what an earlier stage has freed in this process."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    gc.collect()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that no labelled language explains, such as those without a letter."""
    _save_memory(spark)
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    _save_memory(spark)
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that an earlier document has, and count the characters anew."""
    _save_memory(spark)
    return cut_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target sizes."""
    _save_memory(spark)
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids, and back as a check of the whole path."""
    _save_memory(spark)
    return encoded_documents(docs, tokenizer_definition())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again, and only the last one stays."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus") as keep:
        for _, stage in STAGES[:-1]:
            docs = keep(stage(spark, docs, sf_dir))
        return write_shared(STAGES[-1][1](spark, docs, sf_dir), "corpus")
