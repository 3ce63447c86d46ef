"""Near-duplicate groups: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
``percent``; a group is everything reachable by links.  The join is a grouped
prefix join:

1. Documents with the same shingle set collapse into one (by a 128-bit digest).
2. Shingles are put in one global order: the rarer a shingle's rarest word, the
   earlier.  Sets this similar share a shingle within the first
   ``n - ceil(percent * n / 100) + 1`` of each (the prefix).  A shingle whose
   rarest word occurs once in the corpus can have no partner and is not sent.
   Documents with the same prefix and size collapse into one group, and only
   groups meet on prefix shingles.
3. Groups that meet are filtered by size and by the position of the shared
   shingle, expanded to members, and every member pair that is left is verified
   on the whole sets.

A group of thousands of near copies would give millions of pairs.  Only the
groups' connectivity is asked for, so candidates are compared in growing
samples: each document first meets one leader per shingle it shares, linked
documents merge, and the next, larger samples pair only documents that are not
in one component yet.  It ends when every pair has been compared or has become
connected, so the components are exact.

Null or blank texts have no shingles and link with nothing.  Rows with equal
ids count as one document; a null id never links texts.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.staging import discard, shared_folder, stage
from saleslake.llm.vectors import SCHEMA, summed_vectors, vector_blocks
from saleslake.llm.word_arrays import blocks, hashed_words, mix, ranked_shingle_sets, shingle_sets
from saleslake.operators.graph import connected_components

#: Word frequencies are counted in 2**FREQUENCY_BITS buckets, so the table
#: that orders shingles has this fixed size whatever the corpus.  Words that
#: share a bucket only seem more frequent than they are.
FREQUENCY_BITS = 20
#: Partners that a document meets per shared shingle after the leader, and the samples' growth.
FIRST_PARTNERS, PARTNER_GROWTH = 4, 64

PROFILE = f"doc_id long, n_shingles long, digest binary, {SCHEMA}"


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _lists(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values.view(np.int64)))


def _digests(shingles: np.ndarray, firsts: np.ndarray) -> list[bytes]:
    """Order-free 128-bit digest of each set."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(salt)))]) for salt in (1, 2)]
    pairs = np.stack([s[firsts[1:]] - s[firsts[:-1]] for s in sums], axis=1)
    return [row.tobytes() for row in pairs]


def _profile(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "digest", "name", "block", "counts"]
        counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, firsts = hashed_words(texts)
                counts += np.bincount(_buckets(words), minlength=len(counts)).astype(np.uint32)
                shingles, firsts, _ = ranked_shingle_sets(words, firsts, np.zeros(len(words), np.uint8), width)
                n = len(texts)
                ids = batch.column("doc_id").slice(first, n).cast(pa.int64())
                none = [pa.nulls(n, t) for t in (pa.string(), pa.int32(), pa.binary())]
                yield pa.record_batch(
                    [ids, pa.array(np.diff(firsts).astype(np.int64)), pa.array(_digests(shingles, firsts), pa.binary()), *none], names=names
                )
        table = vector_blocks({"words": counts})
        none = [pa.nulls(len(table), t) for t in (pa.int64(), pa.int64(), pa.binary())]
        yield pa.record_batch([*none, *table.columns], names=names)

    return run


def _frequency_ranks(profile: DataFrame) -> np.ndarray:
    """Rounded log2 frequency of each bucket of words, one byte a bucket; at most 1 for words that occur once."""
    blocks_of = profile.where("block is not null").select("name", "block", "counts")
    counts = summed_vectors(blocks_of, 1 << FREQUENCY_BITS).get("words", np.zeros(1 << FREQUENCY_BITS))
    return np.ceil(np.log2(counts + 1)).astype(np.uint8)


def _prefixes(width: int, percent: int, ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column("text")):
                words, firsts = hashed_words(texts)
                shingles, firsts, rank = ranked_shingle_sets(words, firsts, ranks.value[_buckets(words)], width)
                digests = _digests(shingles, firsts)
                sizes = np.diff(firsts)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                order = np.argsort(owner * 256 + rank, kind="stable")
                place = np.arange(len(owner)) - firsts[owner]
                in_prefix = place < (sizes - -(-percent * sizes // 100) + 1)[owner]
                alone = rank[order] <= 1
                keep = in_prefix & ~alone
                kept = np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(sizes)))])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(first, len(texts)).cast(pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(np.bincount(owner[in_prefix & alone], minlength=len(sizes)).astype(np.int64)),
                        _lists(shingles[order][keep], kept),
                    ],
                    names=["doc_id", "digest", "n", "skipped", "prefix"],
                )

    return run


def _id_slots(ids: pa.Array) -> np.ndarray:
    values = ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
    return (mix(values) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _mark_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(1 << FREQUENCY_BITS)
    for batch in batches:
        marks[_id_slots(batch.column("id"))] = 1
    yield vector_blocks({"ids": marks})


#: Parts of the hash space in which a sketch counts a set's shingles.
SKETCH = 256


def _sketch_counts(shingles: np.ndarray, firsts: np.ndarray) -> pa.Array:
    documents = len(firsts) - 1
    owner = np.repeat(np.arange(documents), np.diff(firsts))
    counts = np.bincount(owner * SKETCH + (shingles >> np.uint64(56)).astype(np.int64), minlength=documents * SKETCH)
    return pa.ListArray.from_arrays(
        pa.array(np.arange(documents + 1, dtype=np.int32) * SKETCH), pa.array(np.minimum(counts, 2**31 - 1).astype(np.int32))
    )


def _compared(texts: DataFrame, pairs: DataFrame, width: int, name: str, kind: str, made) -> DataFrame:
    """(doc_id, ``name``) of the documents in ``pairs``: what ``made`` makes of their shingle sets.

    A table of id hashes, of fixed size, spares most other documents the work;
    the join drops the few that it lets through before anything is stored.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    marks = summed_vectors(ids.mapInArrow(_mark_ids, SCHEMA), 1 << FREQUENCY_BITS)
    wanted = texts.sparkSession.sparkContext.broadcast(marks.get("ids", np.zeros(1 << FREQUENCY_BITS)) > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value[_id_slots(batch.column("doc_id"))]))
            for first, part in blocks(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(part)).cast(pa.int64())
                yield pa.record_batch([ids, made(*shingle_sets(part, width))], names=["doc_id", name])

    found = texts.mapInArrow(run, f"doc_id long, {name} {kind}")
    return stage(found.join(ids, found["doc_id"] == ids["id"], "left_semi"), f"compared-{name}")


def _groups(prefixes: DataFrame) -> DataFrame:
    """(group_key, head, documents, prefix): documents with one prefix and size, named by their smallest id."""
    return prefixes.groupBy("group_key").agg(
        F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("documents"), F.first("prefix").alias("prefix")
    )


def _shared_shingles(groups: DataFrame, percent: int) -> DataFrame:
    """(head, token, n, pos, g): groups by each prefix shingle with which they can find a partner.

    Similar sets differ little in size, so a partner is in the same or a
    neighbouring class of sizes; classes are bits of one number per shingle.
    The smaller set of a pair has the shingle in the ``early`` part of its prefix.
    """
    # A little wider than the greatest ratio of sizes, so that rounding puts no pair two classes apart.
    width = max(math.log(100 / percent) * 1.001, 0.001)
    size_class = F.floor(F.log(F.col("n").cast("double")) / width)

    def bit(steps: int) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(size_class + steps, F.lit(64)).cast("int"))

    early = (F.col("n") - F.col("pos")) * (100 + percent) >= F.col("n") * (2 * percent)
    tokens = groups.select("head", "documents", "group_key.*", F.posexplode("prefix").alias("place", "token")).select(
        "head", "documents", "n", (F.col("skipped") + F.col("place")).alias("pos"), "token"
    )
    shared = tokens.groupBy("token").agg(
        F.sum("documents").alias("g"), F.bit_or(bit(0)).alias("sizes"),
        F.coalesce(F.bit_or(F.when(early, bit(0))), F.lit(0).cast("long")).alias("early_sizes"),
    ).where("g > 1 and early_sizes != 0")
    several = F.col("g") > F.bit_count("sizes")
    near_size = F.col("sizes").bitwiseAND(bit(-1).bitwiseOR(bit(1))) != 0
    smaller = F.col("early_sizes").bitwiseAND(bit(-1).bitwiseOR(bit(0))) != 0
    return (
        tokens.join(shared, "token").where((several | near_size) & (early | smaller))
        .select("head", "token", "n", "pos", "g")
    )


def _near(percent: int) -> Column:
    """The size and position filters for documents a and b that share a shingle, in different components."""
    needed = F.ceil(F.lit(percent) * (F.col("a.n") + F.col("b.n")) / F.lit(100 + percent))
    return (
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.n") - F.col("a.pos") >= needed)
        & (F.col("b.n") - F.col("b.pos") >= needed)
        & (F.least("a.n", "b.n") >= needed)
    )


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every document with one leader per shared shingle; similar shingles tend to have the same leader."""
    place = F.struct(F.xxhash64("id").alias("order"), "id", "component", "n", "pos")
    leaders = stage(members.groupBy("token").agg(F.min(place).alias("first")).select("token", "first.*"), "leaders")
    return _ordered_pairs(members.alias("a").join(leaders.alias("b"), _near(percent)))


def _sampled_pairs(members: DataFrame, percent: int, low: int, high: int) -> DataFrame:
    """Pairs with one side among the partners numbered ``low`` to ``high``, on average, of their shingle."""
    turn = (F.abs(F.xxhash64("id")) % F.lit(1 << 30)) * F.col("g") / F.lit(float(1 << 30))
    placed = members.withColumn("turn", F.when(F.col("g") <= FIRST_PARTNERS, 0.0).otherwise(turn)).where(F.col("turn") >= low)
    once = (F.col("a.turn") >= high) | (F.col("a.id") < F.col("b.id"))
    return _ordered_pairs(placed.alias("a").join(placed.where(F.col("turn") < high).alias("b"), _near(percent) & once))


def _possible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches leave room for the similarity: two sets share no more than their parts' smaller counts."""
    left = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"))

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0), lambda t, n: t + n)

    shared = total(F.zip_with("x", "y", lambda m, n: F.least(m, n)))
    enough = shared * (100 + percent) >= percent * (total(F.col("x")) + total(F.col("y")))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", (both * 100 >= percent * (F.size("x") + F.size("y") - both)).alias("linked"))
        .where("linked").select("a", "b")
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, component) after joining the components that ``links`` connect."""
    known = labels.select("id", "component")
    edges = (
        links.join(known.select(F.col("id").alias("a"), F.col("component").alias("u")), "a")
        .join(known.select(F.col("id").alias("b"), F.col("component").alias("v")), "b")
        .select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
        .where("a < b").distinct()
    )
    merged = connected_components(labels.select(F.col("component").alias("node")).distinct(), edges)
    return stage(
        labels.join(merged.withColumnRenamed("component", "merged"), F.col("component") == F.col("node"))
        .select("id", F.col("merged").alias("component")),
        "labels",
    )


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id of the document's group; a document
    without links is its own group.
    """
    spark = documents.sparkSession
    shared_folder(spark, "check")
    texts = documents.select("doc_id", "text")
    profile = stage(texts.mapInArrow(_profile(width), PROFILE), "shingle-profile")
    rows = profile.where("block is null").select("doc_id", "n_shingles", "digest")
    sets_of = stage(
        rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id")), "shingle-sets"
    )

    ranks = spark.sparkContext.broadcast(_frequency_ranks(profile))
    prefixes = stage(
        texts.mapInArrow(_prefixes(width, percent, ranks), "doc_id long, digest binary, n long, skipped long, prefix array<long>")
        .where(F.size("prefix") > 0)
        .join(sets_of.select(F.col("digest"), F.col("id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
        .dropDuplicates(["digest"])
        .withColumn("group_key", F.struct("n", "skipped", F.xxhash64("prefix").alias("x"), F.hash("prefix").alias("y"))),
        "prefixes",
    )
    groups = stage(_groups(prefixes), "prefix-groups")
    shared = stage(_shared_shingles(groups, percent), "shared-shingles")
    ids = prefixes.select("group_key", F.col("doc_id").alias("id")).join(groups.select("group_key", "head"), "group_key")
    members = stage(shared.join(ids.select("head", "id"), "head").drop("head"), "members")
    discard(prefixes, groups, shared)
    labels = stage(members.select("id").distinct().withColumn("component", F.col("id")), "labels")
    low, high = 0, 0
    while True:
        labelled = members.where(F.col("g") > low).join(labels, "id")
        mixed = labelled.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        labelled = stage(labelled.join(mixed.select("token"), "token", "left_semi"), "open-members")
        largest = labelled.agg(F.max("g")).first()[0]
        if largest is None:
            break
        pairs = stage(_sampled_pairs(labelled, percent, low, high) if high else _leader_pairs(labelled, percent), "pairs")
        sketches = _compared(texts, pairs, width, "sketch", "array<int>", _sketch_counts)
        possible = stage(_possible(pairs, sketches, percent), "possible-pairs")
        sets = _compared(texts, possible, width, "shingles", "array<long>", _lists)
        links = stage(_verified(possible, sets, percent), "links")
        if links.limit(1).count():
            merged = _merged(labels, links)
            discard(labels)
            labels = merged
        discard(labelled, pairs, sketches, possible, sets, links)
        if largest <= high:
            break
        low, high = high, high * PARTNER_GROWTH or FIRST_PARTNERS

    components = stage(
        sets_of.join(labels, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id")), "components"
    )
    discard(members, labels, sets_of)
    return rows.join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, unchanged, without those that near-repeat one with a smaller id.

    Of rows with equal ids one stays; documents without an id stay.
    """
    groups = stage(near_duplicate_groups(documents, width, percent), "groups")
    kept = documents.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeated.limit(1).count():
        kept = kept.where("doc_id is null").unionByName(kept.where("doc_id is not null").dropDuplicates(["doc_id"]))
    return kept.select(documents.columns)
