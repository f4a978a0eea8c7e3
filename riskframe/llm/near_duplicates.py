"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its distinct word shingles. Its signature keeps 16
bits of each of 32 minimum hashes, split into 8 chunks of 4. By the pigeonhole
principle two signatures that differ in at most 13 places have two chunks with
at most one error. One allowed error is enumerated by leaving out each place of
a chunk in turn, so such pairs meet under at least two of 32 keys.

Documents that meet are gathered to clusters by their links to the smallest
document of every key they hold; no pairs are listed. One common key is
enough, as two documents may share each of their keys with another smallest one. Within a cluster the links are
confirmed on the full shingle sets: a breadth-first search counts the common
shingles of one document with all that share a rare one and are not reached yet. Clusters beyond a
fixed size are dealt to blocks. Each block also gets the cluster's smallest
document; only documents that do not hang together with it are then compared
with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.textbytes import WHITE_SPACE, RangeHash, blocks, byte_codes, lower_ascii, mix, utf8, words
from riskframe.session import cut_lineage, ship_package

CHUNKS, PLACES = 8, 4
#: Largest number of shingles compared in one task.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, end, shingles, counts) per block: each document's distinct 48-bit shingle hashes in order.

    A document of fewer than ``size`` words has its whole sequence as one shingle.
    """
    codes = byte_codes()
    weights = mix(np.arange(2, 2 + size, dtype=np.uint64)) | np.uint64(1)
    for first, end, part, at in blocks(data, offsets):
        part = lower_ascii(part)
        begin, stop, doc = words(part, at, WHITE_SPACE)
        word = RangeHash(part, codes)(begin, stop)
        n_words = np.bincount(doc, minlength=end - first)
        start = np.cumsum(n_words) - n_words
        left = (start + n_words)[doc] - np.arange(len(doc))  # words from here to the document's end
        heads = np.flatnonzero((left >= size) | ((left == n_words[doc]) & (left < size)))
        total = np.zeros(len(heads), np.uint64)
        for i, weight in enumerate(weights):
            there = left[heads] > i
            total[there] += word[heads[there] + i] * weight
        key = np.sort(doc[heads].astype(np.uint64) << np.uint64(48) | mix(total) >> np.uint64(16))
        key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
        counts = np.bincount((key >> np.uint64(48)).astype(np.int64), minlength=end - first)
        yield first, end, key & np.uint64((1 << 48) - 1), counts


def chunk_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The 32 keys of every non-empty set: a chunk's number, the place left out, and three 16-bit values."""
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    slots = CHUNKS * PLACES
    factors = mix(np.arange(1001, 1001 + 2 * slots, dtype=np.uint64)) | np.uint64(1)
    low = np.empty((len(counts), slots), np.uint64)
    for i in range(slots):
        x = shingles * factors[2 * i]
        x ^= x >> np.uint64(32)
        x *= factors[2 * i + 1]
        low[:, i] = np.minimum.reduceat(x, starts) if len(starts) else 0
    low = mix(low) & np.uint64(0xFFFF)
    keys = np.empty((len(counts), slots), np.uint64)
    for i in range(slots):
        chunk, out = divmod(i, PLACES)
        a, b, c = (low[:, chunk * PLACES + p] for p in range(PLACES) if p != out)
        keys[:, i] = np.uint64(i) << np.uint64(48) | a << np.uint64(32) | b << np.uint64(16) | c
    return keys.astype(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, digest, keys) of documents (id, t): set size, a hash of the set, and its chunk keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, shingles, counts in shingle_sets(*utf8(batch.column(1)), size):
                full = counts > 0
                keys = np.zeros((end - first, CHUNKS * PLACES), np.int64)
                digest = np.zeros(end - first, np.uint64)
                if full.any():
                    keys[full] = chunk_keys(shingles, counts)
                    digest[full] = np.add.reduceat(mix(shingles + np.uint64(1)), (np.cumsum(counts) - counts)[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(counts, pa.int64()), pa.array(digest.astype(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))],
                    ["id", "n", "digest", "keys"])

    return docs.mapInArrow(run, "id long, n long, digest long, keys array<long>")


def sets(docs: DataFrame, size: int) -> DataFrame:
    """Replace the text column ``t`` by the binary shingle set."""
    schema = ", ".join(f"{c} {'binary' if c == 't' else kind}" for c, kind in docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("t")
            for first, end, shingles, counts in shingle_sets(*utf8(batch.column(at)), size):
                cuts = np.append(0, np.cumsum(counts))
                found = [shingles[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
                yield batch.slice(first, end - first).set_column(at, "t", pa.array(found, pa.binary()))

    return docs.mapInArrow(run, schema)


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places of the given ranges, one range after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


class Holders:
    """Which sets list a term, for terms and sets that may still be asked for."""

    def __init__(self, term: np.ndarray, holder: np.ndarray, terms: int):
        order = np.argsort(term, kind="stable")
        self.term, self.holder, self.terms = term[order], holder[order], terms
        self.first = np.append(0, np.cumsum(np.bincount(term, minlength=terms)))

    def of(self, terms: np.ndarray) -> np.ndarray:
        start = self.first[terms]
        return self.holder[spans(start, self.first[terms + 1] - start)]

    def only(self, wanted: np.ndarray) -> Holders:
        keep = wanted[self.holder]
        return Holders(self.term[keep], self.holder[keep], self.terms)


def linked(shingle_lists: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of every set, linking sets whose likeness is at least ``percent`` / 100.

    A breadth-first search. Shingles are put in one order, rare ones first. Two
    sets that are alike then share a shingle among the first few of both: the
    more a set must share, the fewer. Only sets that meet there are compared,
    so a template in many sets doesn't bring them together. Sets already
    reached leave the lists whenever half of the listed ones have been, so a
    large group of near copies is not read once for each of its members.
    """
    n = len(shingle_lists)
    sizes = np.array([len(x) for x in shingle_lists], np.int64)
    cuts = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(n), sizes)
    names, term = np.unique(np.concatenate(shingle_lists) if n else np.zeros(0, np.uint64), return_inverse=True)
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(np.bincount(term, minlength=len(names)), kind="stable")] = np.arange(len(names))
    term = rank[term]
    term = term[np.lexsort((term, owner))]
    place = np.arange(len(term)) - cuts[owner]
    # A set shares at least these shingles with a smaller set, and with one that is not smaller.
    long = sizes + (percent * sizes) // -100 + 1
    short = sizes + (2 * percent * sizes) // -(100 + percent) + 1
    in_long, in_short = place < long[owner], place < short[owner]
    smaller = Holders(term[in_short], owner[in_short], len(names))
    larger = Holders(term[in_long], owner[in_long], len(names))
    meets = np.where(in_long, np.diff(smaller.first)[term] > in_short, False) | np.where(in_short, np.diff(larger.first)[term] > 1, False)
    alone = np.ones(n, bool)
    alone[owner[meets]] = False
    component = np.where(alone, np.arange(n), -1)
    left, listed = int(n - alone.sum()), n
    mine = np.zeros(len(names), bool)
    for seed in np.flatnonzero(~alone):
        if component[seed] >= 0:
            continue
        component[seed], reached, left = seed, [seed], left - 1
        while reached and left:
            x = reached.pop()
            if 2 * left < listed:
                smaller, larger, listed = smaller.only(component < 0), larger.only(component < 0), left
            terms = term[cuts[x]:cuts[x + 1]]
            near = np.append(smaller.of(terms[:long[x]]), larger.of(terms[:short[x]]))
            near = np.unique(near[component[near] < 0])
            if not len(near):
                continue
            mine[terms] = True
            hits = np.append(0, np.cumsum(mine[term[spans(cuts[near], sizes[near])]]))
            mine[terms] = False
            ends = np.cumsum(sizes[near])
            common = hits[ends] - hits[ends - sizes[near]]
            near = near[100 * common >= percent * (sizes[x] + sizes[near] - common)]
            component[near] = seed
            left -= len(near)
            reached.extend(near.tolist())
    return component


def confirmed(members: DataFrame, percent: int) -> DataFrame:
    """(id, component) of every row (pack, id, t), compared with the rows of its pack."""

    def run(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("id"))
        order = np.argsort(ids, kind="stable")  # a component is then named by its smallest id
        found = table.column("t").combine_chunks().take(pa.array(order))
        component = linked([np.frombuffer(x.as_buffer(), np.uint64) for x in found], percent)
        return pa.table({"id": ids[order], "component": ids[order][component]})

    return members.select("pack", "id", "t").groupBy("pack").applyInArrow(run, "id long, component long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the likeness (intersection by union) of their
    shingle sets is at least ``percent`` / 100; ``component_id`` is the smallest
    id that links lead to, and the document of that id is kept. Documents
    without words or text are linked with nothing. Rows that repeat an id
    belong together; rows with a null id are linked with nothing and kept. An
    empty table gives no rows. Only the two named columns are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("t"))
    signed = cut_lineage(signatures(docs, size))
    usable = signed.where("n > 0 and id is not null")
    # Equal sets share one representative, their smallest id.
    classes = usable.groupBy("n", "digest").agg(F.min("id").alias("rep"))
    reps = usable.join(classes.select(F.col("rep").alias("id"), "n", "digest"), ["id", "n", "digest"], "left_semi")
    keys = reps.select("id", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("id").alias("centre"), F.count("*").alias("held")).where("held > 1")
    met = keys.join(centres, "key").where("id > centre")
    clusters = connected_components(met, "id", "centre")

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    held = cut_lineage(sets(docs.join(members, "id"), size))
    weight = (F.length("t") / 8).cast("long")
    large = held.groupBy("cluster").agg(F.sum(weight).alias("w")).where(F.col("w") > block_shingles).select(
        "cluster", F.ceil(F.col("w") / block_shingles).cast("int").alias("blocks"))
    large = cut_lineage(large)
    total = held.agg(F.sum(weight)).first()[0] or 0
    packs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * total // block_shingles)
    whole = held.join(large, "cluster", "left_anti").withColumn("pack", F.pmod(F.xxhash64("cluster"), F.lit(packs)))
    links = confirmed(whole, percent)

    if large.head(1):
        dealt = held.join(large, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        hubs = dealt.where("id = cluster").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pack = F.xxhash64("cluster", "block").alias("pack")
        within = cut_lineage(confirmed(dealt.where("id != cluster").unionByName(hubs).select(pack, "id", "t"), percent))
        # The hub is its cluster's smallest id, so whatever hangs together with it bears its id.
        apart = dealt.join(within.where("id != component").select("id", "component"), "id", "left").where(
            "coalesce(component, id) != cluster")
        crowd = apart.groupBy("cluster").agg(F.ceil(F.sum(weight) / block_shingles).cast("int").alias("parts"))
        seekers = apart.join(crowd, "cluster").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
        seekers = seekers.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        others = dealt.join(crowd, "cluster").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        pack = F.xxhash64("cluster", "block", "part").alias("pack")
        across = seekers.select(pack, "id", "t").unionByName(others.select(pack, "id", "t")).dropDuplicates(["pack", "id"])
        joined = within.unionByName(confirmed(across, percent))
        merged = connected_components(joined, "id", "component").select(F.col("node").alias("id"), "component")
        links = links.unionByName(merged)

    found = links.where("component != id").groupBy("id").agg(F.min("component").alias("component"))
    classes = (classes.join(found, classes["rep"] == found["id"], "left")
               .select("n", "digest", F.coalesce("component", "rep").alias("component")))
    own = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    rows = signed.select("id", "n", "digest").join(classes, ["n", "digest"], "left").withColumn("own", own)
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("own").alias("component_id"),
                       F.coalesce(F.col("id") == F.col("own"), F.lit(True)).alias("kept"))
