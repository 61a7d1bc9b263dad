"""Near-duplicate documents: bottom-k sketches find candidates, whole shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.words import hash_bytes, slices, split_words
from tagwise.session import scratch_tables, write_shared
from tagwise.sources.tables import read_table

SKETCH = 32
CHUNK_ROWS = 512


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of ``width`` following words of each text, in lower case (A-Z)."""
    for part in slices(texts, 2 << 20):
        words = split_words(part)
        code = hash_bytes(pc.ascii_lower(words.distinct))[words.codes]
        for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
            own, n = code[a:b], min(width, b - a)
            if not n:
                yield np.zeros(0, np.int64)
                continue
            found = np.full(len(own) - n + 1, n, np.uint64)
            for k in range(n):
                found = (found ^ own[k : k + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
                found ^= found >> np.uint64(32)
            yield np.unique((found * np.uint64(0xD6E8FEB86659FD93)).view(np.int64))


def signatures(texts: pa.Array, width: int) -> pa.Array:
    """Size of each text's set, a hash of it, its ``SKETCH`` smallest members and their parities.

    The parities tell for 128 slots whether an odd number of those members falls
    there, so two sketches differ in about as many slots as members.
    """
    sizes, digests, sketches = [], [], []
    for found in shingle_sets(texts, width):
        sizes.append(len(found))
        digests.append(xxhash.xxh3_64_intdigest(found))
        sketches.append(found[:SKETCH].copy())  # a view would keep the whole set in memory
    digest = np.array(digests, np.uint64).view(np.int64)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
    flat = np.concatenate(sketches) if sketches else np.zeros(0, np.int64)
    slot = np.repeat(np.arange(len(sizes)), np.diff(starts)) * 128 + (flat & 127)
    odd = np.packbits(np.bincount(slot, minlength=128 * len(sizes)).reshape(-1, 128) & 1, axis=1).view(np.int64)
    columns = [pa.array(sizes, pa.int64()), pa.array(digest), pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))]
    columns += [pa.array(np.ascontiguousarray(odd[:, k])) for k in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["n", "digest", "sketch", "odd_a", "odd_b"])


def _whole_sets(texts: pa.Array, width: int) -> pa.Array:
    sets = list(shingle_sets(texts, width))
    digest = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(digest), pa.array(sets, pa.list_(pa.int64()))], ["digest", "members"])


def likely_pairs(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Pairs within each run of equal ``key`` whose sizes and parities allow for the threshold.

    Each row is paired with the most similar one before it and the most similar
    one after it.  Rows that have further such pairs are returned too, with no
    ``b``, so that those pairs can be compared later.
    """
    key, node, size, odd_a, odd_b = (rows[c].to_numpy() for c in ("key", "node", "n", "odd_a", "odd_b"))
    odd_a, odd_b = odd_a.view(np.uint64), odd_b.view(np.uint64)  # bits of signed numbers are not counted as they stand
    least, partner = np.full((2, len(key)), 129), np.full((2, len(key)), -1)
    row, last = np.arange(len(key)), np.searchsorted(key, key, "right")
    further = np.zeros(len(key), np.int64)
    for lag in range(1, len(key)):
        i = row = row[row + lag < last[row]]
        if not len(i):
            break
        j = i + lag
        fits = np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j]) - 1e-9
        i, j = i[fits], j[fits]
        apart = np.bitwise_count(odd_a[i] ^ odd_a[j]) + np.bitwise_count(odd_b[i] ^ odd_b[j])
        # whole sets differ in a known share of their members; of sketches, at most 36 members of 64 do
        both = size[i] + size[j]
        near = apart <= np.where(np.maximum(size[i], size[j]) <= SKETCH, (1 - threshold) / (1 + threshold) * both + 1e-9, 30)
        i, j, apart = i[near], j[near], apart[near]
        further[i] += 1  # no row stands twice on one side
        further[j] += 1
        for k, (own, other) in enumerate(((j, i), (i, j))):
            better = apart < least[k, own]
            least[k, own[better]], partner[k, own[better]] = apart[better], other[better]
    k, j = np.nonzero(partner >= 0)
    i = partner[k, j]
    i, j = np.unique([np.minimum(i, j), np.maximum(i, j)], axis=1)
    further -= np.bincount(np.concatenate([i, j]), minlength=len(key))
    rest = np.flatnonzero(further)
    a, b = np.minimum(node[i], node[j]), np.maximum(node[i], node[j])
    second = pa.array(np.concatenate([b, node[rest]]), mask=np.arange(len(b) + len(rest)) >= len(b))
    return pa.record_batch({"a": np.concatenate([a, node[rest]]), "b": second, "value": rows["value"].to_numpy()[np.concatenate([i, rest])]})


def links_across(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links, confirmed on whole sets, between rows of side 1 and rows of side 0 that share a ``key``.

    One link is enough for each row and each other component.
    """
    key, node, size, side, component = (rows[c].to_numpy() for c in ("key", "node", "n", "side", "component"))
    lists = rows["members"].combine_chunks()
    starts, flat = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
    found: list[tuple[int, int]] = []
    hundredths = round(100 * threshold)
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    for begin, end in zip(begins, np.append(begins[1:], len(key)), strict=True):
        run = np.arange(begin, end)
        inner = run[side[begin:end] == 0]
        for x in run[side[begin:end] == 1]:
            own = flat[starts[x] : starts[x + 1]]
            fits = (component[inner] != component[x]) & (np.minimum(size[inner], size[x]) >= threshold * np.maximum(size[inner], size[x]) - 1e-9)
            others = inner[fits]
            if not len(others):
                continue
            members = np.concatenate([flat[starts[y] : starts[y + 1]] for y in others])
            hit = own[np.minimum(np.searchsorted(own, members), len(own) - 1)] == members
            shared = np.add.reduceat(hit, np.cumsum(size[others]) - size[others], dtype=np.int64)
            near = others[100 * shared >= hundredths * (size[others] + len(own) - shared)]
            found += [(node[x], node[y]) for y in near[np.unique(component[near], return_index=True)[1]]]
    return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _by_key(members: DataFrame, compare: Callable[[pa.Table, float], pa.RecordBatch], threshold: float, schema: str) -> DataFrame:
    """Apply ``compare`` to all rows with the same ``key``, at most some hundred each."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (part for b in batches for part in (b.slice(at, 2000) for at in range(0, len(b), 2000))):
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            whole = int(np.searchsorted(rows["key"].to_numpy(), rows["key"][-1].as_py()))  # the last key may go on
            if whole:
                yield compare(rows.slice(0, whole), threshold)
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield compare(rest, threshold)

    return members.repartition("key").sortWithinPartitions("key", "node").mapInArrow(scan, schema)


def _estimated(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose similarity, told by the smallest members of their union, may reach the threshold."""
    sided = pairs
    for side in ("a", "b"):
        sided = sided.join(classes.select(F.col("node").alias(side), F.col("sketch").alias(f"of_{side}"), F.col("n").alias(f"n_{side}")), side)
    partial = F.greatest("n_a", "n_b") > SKETCH
    union = F.array_sort(F.array_union("of_a", "of_b"))
    least = F.when(partial, F.slice(union, 1, SKETCH)).otherwise(union)
    near = F.size(F.array_intersect(least, F.array_intersect("of_a", "of_b"))) / F.size(least)
    # five standard deviations of the estimate, none where the sketches are the whole sets
    doubt = F.when(partial, 5 * (threshold * (1 - threshold) / SKETCH) ** 0.5).otherwise(1e-9)
    return sided.where(near >= threshold - doubt).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of whole sets with a Jaccard similarity of ``threshold`` or more."""
    sided = pairs
    for side in ("a", "b"):
        sided = sided.join(sets.select(F.col("node").alias(side), F.col("members").alias(f"of_{side}")), side)
    shared = F.size(F.array_intersect("of_a", "of_b"))
    counted = sided.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.where(100 * F.col("shared") >= round(100 * threshold) * (F.col("total") - F.col("shared"))).select("a", "b")


def _sets_of(nodes: DataFrame, documents: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """``node, members`` of the given classes, from the text of one document each."""
    whole = F.arrow_udf(lambda texts: _whole_sets(texts, width), "digest long, members array<long>")
    wanted = classes.join(nodes, "node", "left_semi").select("node", F.col("first_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    return texts.select("doc_id", "node", whole("text").alias("s")).where("s.digest = node").dropDuplicates(["doc_id", "node"]).select("node", "s.members")


def near_duplicates(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``threshold`` or more.

    ``documents`` has ``doc_id, text``.  A document's set holds its distinct runs
    of ``width`` words in lower case; with fewer words, all of them as one run.
    Returns, for each row, ``doc_id, n_shingles, digest`` (a hash of the set),
    ``component_id`` (the smallest ``doc_id`` reachable by links, itself included)
    and ``kept`` (whether it is that one).  Texts that are null or have no word
    link with nothing; repeated rows link with each other; a null ``doc_id``
    stays in its group but never names it unless all are null.

    Documents with equal sets become one class.  Classes meet in the inverted
    lists of their rarest sketch values, as many as are needed for two similar
    sets to share one.  A long list is cut into chunks; each class proposes its
    most similar neighbors there, which whole sets confirm.  Classes with further
    likely pairs, and all of a long list, are compared in full where they are then
    still apart, so no pair is left out and a large group of copies costs few pairs.
    """
    spark = documents.sparkSession
    signature = F.arrow_udf(lambda texts: signatures(texts, width), "n long, digest long, sketch array<long>, odd_a long, odd_b long")
    with scratch_tables(spark, "near-duplicates") as keep:
        signed = keep(documents.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"))
        one = [F.first(c).alias(c) for c in ("n", "sketch", "odd_a", "odd_b")]
        classes = keep(signed.where("n > 0").groupBy(F.col("digest").alias("node")).agg(F.min("doc_id").alias("first_id"), *one))
        members = keep(_list_members(classes))
        sizes = keep(members.groupBy("value").agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("chunks")).where("chunks > 1"))
        chunked = members.join(sizes, "value", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        chunk = F.pmod(F.xxhash64("node", "value"), "chunks")
        chunked = chunked.withColumn("key", F.xxhash64("value", chunk)).drop("chunks")
        found = keep(_by_key(chunked, likely_pairs, threshold, "a long, b long, value long"))
        likely = keep(_estimated(found.where("b IS NOT NULL").select("a", "b").distinct(), classes, threshold))
        further = found.where("b IS NULL").select("value", F.col("a").alias("node")).join(sizes, "value", "left_anti")
        listed = keep(members.join(further, ["value", "node"], "left_semi").union(members.join(sizes, "value", "left_semi")))
        needed = listed.select("node").union(likely.select("a")).union(likely.select("b")).distinct()
        sets = keep(_sets_of(needed, documents, classes, width))
        links = keep(_confirmed(likely, sets, threshold))
        apart = _still_apart(listed, connected_components(links)).join(sets, "node")
        more = keep(_by_key(apart, links_across, threshold, "a long, b long"))
        groups = connected_components(links.union(more))

        labelled = classes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
        names = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
        named = labelled.join(names, "component").select(F.col("node").alias("digest"), "component_id")
        rows = signed.where("n > 0").join(named, "digest").select("doc_id", "n", "digest", "component_id")
        alone = signed.where("n = 0").select("doc_id", "n", "digest", F.col("doc_id").alias("component_id"))
        result = rows.union(alone).withColumnRenamed("n", "n_shingles")
        return write_shared(result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))), "near-duplicates")


def _list_members(classes: DataFrame) -> DataFrame:
    """``value, node, n, odd_a, odd_b`` for the rarest sketch values of each class.

    Two sets of similarity 0.8 share at least 7 of 16 sketch values but for one
    case in a million.  So a class needs that many values that others have too,
    and, leaving out all but one of them from the common end, still meets the other.
    """
    postings = classes.select("node", F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").count().where("count > 1")
    least = F.greatest(F.lit(1), F.floor(F.least(F.lit(SKETCH), "n") * 7 / 16)).cast("int")
    values = postings.join(shared, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("values"))
    rare = values.join(classes.select("node", "n", "odd_a", "odd_b", least.alias("least")), "node").where(F.size("values") >= F.col("least"))
    first = F.expr("slice(values, 1, size(values) - least + 1)")
    return rare.select("node", "n", "odd_a", "odd_b", F.explode(first).alias("v")).select("v.value", "node", "n", "odd_a", "odd_b")


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of lists in which several components are left, dealt so that all those meet.

    Members outside the largest component of a list (side 1) are compared with
    all members (side 0), chunk by chunk.
    """
    named = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = named.groupBy("value", "component").count().groupBy("value").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("n_all"), F.max("count").alias("n_in"))
    lists = counts.where("n_all > n_in").select(
        "value", "largest", F.ceil(F.col("n_all") / CHUNK_ROWS).alias("chunks"), F.ceil((F.col("n_all") - F.col("n_in")) / CHUNK_ROWS).alias("outer_chunks")
    )
    rows = named.join(lists, "value")
    place = F.xxhash64("node", "value")
    inner = rows.withColumn("i", F.pmod(place, "chunks")).withColumn("o", F.explode(F.sequence(F.lit(0), F.col("outer_chunks") - 1))).withColumn("side", F.lit(0))
    outer = rows.where("component != largest").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("o", F.pmod(place, "outer_chunks")).withColumn("side", F.lit(1))
    key = F.xxhash64("value", "i", "o").alias("key")
    columns = ["node", "n", "component", "side"]
    return inner.select(key, *columns).union(outer.select(key, *columns))


def one_of_each_group(documents: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without the near-duplicates of one with a smaller ``doc_id``.

    Rows that repeat an id and its text are reduced to one.  Documents without
    an id are not compared and all stay, and so do those without a word.
    """
    found = near_duplicates(documents.where("doc_id IS NOT NULL"), width, threshold)
    per_id = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    rest = documents.join(per_id.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    repeated = per_id.where("kept AND rows > 1").select("doc_id")
    if repeated.isEmpty():
        return rest.select(documents.columns)
    once = rest.join(repeated, "doc_id", "left_anti").select(documents.columns)
    return once.union(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(documents.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their word pairs."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
