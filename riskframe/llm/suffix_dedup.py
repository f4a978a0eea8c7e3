"""Removal of long byte strings that already occur in an earlier document.

A byte goes when it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Comparing every position of the corpus would move many times
its size, so suffixes are sampled: each window of ``length`` bytes chooses the
20-byte string of lowest hash inside it, and equal windows choose equal
strings. About one position in sixteen is chosen. Three steps follow:

1. Every chosen position sends a hash of its string and one of its whole
   context (all windows that chose it). Equal contexts answer each other.
2. Where one string stands in different contexts, one copy of each context is sent. Their
   suffixes are sorted by a mergesort that finds the common extension of two
   suffixes by binary search over polynomial prefix hashes; neighbours in that
   order, checked byte by byte, tell which single windows are shared.
3. The answers return to the documents, which cut the covered bytes.

Documents travel in blocks. A block names each context once, with its smallest
document, so a string that a third of all documents share costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textbytes import RangeHash, blocks, byte_codes, mix, utf8
from riskframe.session import ship_package

#: Bytes of the strings that windows choose.
SAMPLE = 20
#: Low bits of a sort key that hold a position in a block of text.
PLACE = np.uint64((1 << 28) - 1)
#: A key holds 28 bits of the string's hash, besides those that chose its group, and 36 of its context's.
CONTEXT_BITS = np.uint64(36)
LAST_ID = np.iinfo(np.int64).max

ANSWERS = "block int, keys binary, docs binary, marks binary"
CONTEXTS = "route int, block int, key long, doc long, lead int, windows int, bytes binary"


def planes(x: np.ndarray) -> bytes:
    """64-bit numbers byte plane by byte plane, which compresses where high bytes are equal."""
    return np.ascontiguousarray(x.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unplanes(x: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view("<i8").ravel()


class Samples:
    """Chosen positions of one run of documents.

    ``at`` is the position, ``first`` and ``last`` the starts of the windows
    that chose it, ``doc`` the document's number, ``route`` and ``key`` name
    string and context.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, routes: int):
        self.at = self.first = self.last = self.doc = self.route = np.zeros(0, np.int64)
        self.key = np.zeros(0, np.uint64)
        if len(data) < length:
            return
        hashes = RangeHash(data, byte_codes())
        strings = mix((hashes.sums[SAMPLE:] - hashes.sums[:-SAMPLE]) * hashes.back[:len(data) - SAMPLE + 1])
        lowest = strings & ~PLACE | np.arange(len(strings), dtype=np.uint64)
        wide, width = length - SAMPLE + 1, 1
        while width < wide:
            step = min(width, wide - width)
            lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
            width += step
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(lowest)]
        window = np.flatnonzero(np.arange(len(lowest)) + length <= offsets[1:][doc])
        if not len(window):
            return
        chosen = (lowest[window] & PLACE).astype(np.int64)
        head = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        self.at, self.first = chosen[head], window[head]
        self.last = window[np.append(head[1:], len(window)) - 1]
        self.doc = doc[self.first]
        name = mix(strings[self.at] + np.uint64(1))
        context = mix(hashes(self.first, self.last + length) + (self.at - self.first).astype(np.uint64))
        self.route = ((name >> np.uint64(32)) % np.uint64(routes)).astype(np.int64)
        self.key = name << CONTEXT_BITS | context >> (np.uint64(64) - CONTEXT_BITS)


def sampled(table: pa.Table, length: int, routes: int) -> Iterator[tuple]:
    """(bytes, offsets, ids, samples) for every run of documents of a block."""
    ids = np.asarray(table.column("id").combine_chunks())
    data, offsets = utf8(table.column("t"))
    for first, end, part, at in blocks(data, offsets):
        yield part, at, ids[first:end], Samples(part, at, length, routes)


def smallest(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every distinct key with its smallest document."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[head], np.minimum.reduceat(docs, head) if len(head) else docs[:0]


def index(length: int, routes: int):
    """Step 1, in a block: (route, block, keys, docs) for every route."""

    def run(table: pa.Table) -> pa.Table:
        found = [(s.route, s.key, ids[s.doc]) for _, _, ids, s in sampled(table, length, routes)]
        route, key, doc = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(route, kind="stable")
        cuts = np.searchsorted(route[order], np.arange(routes + 1))
        rows = [(r, *smallest(key[order[i:j]], doc[order[i:j]])) for r, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
        block = table.column("block")[0].as_py()
        return pa.table({"route": pa.array([r for r, _, _ in rows], pa.int32()),
                         "block": pa.array([block] * len(rows), pa.int32()),
                         "keys": pa.array([planes(k) for _, k, _ in rows], pa.binary()),
                         "docs": pa.array([planes(d) for _, _, d in rows], pa.binary())})

    return run


#: Marks of answers: a smaller document has the context, or the context is asked for. Other marks
#: are sets of shared windows, one bit each.
KNOWN, WANTED = -1, -2


def answers(block: np.ndarray, keys: np.ndarray, docs: np.ndarray, marks: np.ndarray) -> pa.Table:
    """One row for each block that gets answers."""
    order = np.argsort(block, kind="stable")
    names, cuts = np.unique(block[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(names) else []
    columns = [pa.array([planes(x[part]) for part in parts], pa.binary()) for x in (keys, docs, marks)]
    return pa.table([pa.array(names, pa.int32()), *columns], ["block", "keys", "docs", "marks"])


def match(table: pa.Table) -> pa.Table:
    """Step 1, for a route: tell blocks of smaller documents with their contexts, and ask for contexts that differ."""
    keys = [unplanes(k.as_buffer()).view(np.uint64) for k in table.column("keys")]
    docs = np.concatenate([unplanes(d.as_buffer()) for d in table.column("docs")])
    block = np.repeat(np.asarray(table.column("block")), [len(k) for k in keys])
    keys = np.concatenate(keys)
    order = np.lexsort((docs, keys))
    keys, docs, block = keys[order], docs[order], block[order]
    head = np.append(True, keys[1:] != keys[:-1])
    low = docs[head][np.cumsum(head) - 1]
    later = docs > low
    name, owner = keys[head] >> CONTEXT_BITS, docs[head]
    cut = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
    differ = np.repeat(np.minimum.reduceat(owner, cut) < np.maximum.reduceat(owner, cut), np.diff(np.append(cut, len(name))))
    marks = np.repeat([KNOWN, WANTED], [later.sum(), differ.sum()])
    return answers(np.append(block[later], block[head][differ]), np.append(keys[later], keys[head][differ]),
                   np.append(low[later], owner[differ]), marks)


def answered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, documents and marks of all answers to a block, in the order of the keys."""
    keys, docs, marks = (np.concatenate([np.zeros(0, np.int64), *(unplanes(x.as_buffer()) for x in table.column(c))])
                         for c in ("keys", "docs", "marks"))
    order = np.lexsort((docs, keys.view(np.uint64)))
    return keys.view(np.uint64)[order], docs[order], marks[order]


def found_in(keys: np.ndarray, docs: np.ndarray, wanted: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (key, doc) are among the sorted (wanted, owner), whose keys are distinct, and where."""
    if not len(wanted):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
    return (wanted[at] == keys) & (owner[at] == docs), at


def contexts(length: int, routes: int):
    """Step 2, in a block: the contexts it was asked for."""

    def run(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        wanted, owner, marks = answered(told)
        wanted, owner = wanted[marks == WANTED], owner[marks == WANTED]
        out = []
        for data, _, ids, s in sampled(table, length, routes) if len(wanted) and len(table) else []:
            hit = np.flatnonzero(found_in(s.key, ids[s.doc], wanted, owner)[0])
            _, once = np.unique(s.key[hit], return_index=True)
            hit, text = hit[once], data.tobytes()
            out.append(pa.table({
                "route": pa.array(s.route[hit], pa.int32()),
                "block": pa.array(np.full(len(hit), key[0].as_py()), pa.int32()),
                "key": pa.array(s.key[hit].view(np.int64)), "doc": pa.array(ids[s.doc[hit]]),
                "lead": pa.array(s.at[hit] - s.first[hit], pa.int32()),
                "windows": pa.array(s.last[hit] - s.first[hit] + 1, pa.int32()),
                "bytes": pa.array([text[i:j + length] for i, j in zip(s.first[hit], s.last[hit])], pa.binary())}))
        if out:
            return pa.concat_tables(out)
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.table([pa.array([], k) for k in kinds], ["route", "block", "key", "doc", "lead", "windows", "bytes"])

    return run


class Suffixes:
    """Suffixes data[start:start + size], ordered by comparing prefix hashes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray):
        self.data, self.start, self.size = np.append(data, np.uint8(0)), start, size
        self.hashes = RangeHash(data, byte_codes())

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension, by binary search over the hashes."""
        low, high = np.zeros(len(a), np.int64), np.minimum(self.size[a], self.size[b])
        while (low < high).any():
            middle = (low + high + 1) // 2
            i, j = self.start[a], self.start[b]
            equal = self.hashes(i, i + middle) == self.hashes(j, j + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b."""
        same = self.common(a, b)
        ends = (same == self.size[a]) | (same == self.size[b])
        x, y = (self.data[np.minimum(self.start[s] + same, len(self.data) - 1)] for s in (a, b))
        return np.where(ends, self.size[a] < self.size[b], x < y)

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order by group, then by suffix: a mergesort that merges the runs of all groups together."""
        order = np.argsort(group, kind="stable")
        _, first, counts = np.unique(group[order], return_index=True, return_counts=True)
        base, total = np.repeat(first, counts), np.repeat(counts, counts)
        place = np.arange(len(order)) - base
        run = 1
        while (total > run).any():
            moving = np.flatnonzero(total > run)
            here, size, mine = base[moving], total[moving], place[moving]
            pair = mine // (2 * run) * 2 * run
            second = mine - pair >= run
            other = here + np.where(second, pair, np.minimum(pair + run, size))
            limit = here + np.where(second, pair + run, np.minimum(pair + 2 * run, size))
            low, high = other.copy(), limit.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                x, y = order[moving[open_]], order[middle]
                # Equal suffixes keep their order: those of the first run come first.
                ahead = np.where(second[open_], ~self.before(x, y), self.before(y, x))
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            rank = mine - pair - np.where(second, run, 0) + low - other
            target = here + pair + rank
            new = order.copy()
            new[target] = order[moving]
            order, run = new, 2 * run
        return order


def padded(data: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` bytes from given places; zeros after the end."""
    column = np.arange(width)
    inside = column < size[:, None]
    return np.where(inside, data[np.minimum(start[:, None] + column, len(data) - 1)], 0)


def shared_windows(length: int):
    """Step 2, for a route: which windows of each context occur in a smaller document."""

    def run(table: pa.Table) -> pa.Table:
        name = np.asarray(table.column("key").combine_chunks()).view(np.uint64) >> CONTEXT_BITS
        doc, lead, windows, block = (np.asarray(table.column(c).combine_chunks()).astype(np.int64) for c in ("doc", "lead", "windows", "block"))
        data, offsets = utf8(table.column("bytes"))
        middle, size = offsets[:-1] + lead, np.diff(offsets) - lead
        suffixes = Suffixes(data, middle, size)
        order = suffixes.sort(name)
        right = padded(data, middle[order], size[order], length)
        # Neighbours' common length from the bytes themselves; a wrong order can only come from equal hashes of different strings.
        unequal = right[1:] != right[:-1]
        shorter = np.minimum(size[order][1:], size[order][:-1])
        common = np.minimum(np.where(unequal.any(axis=1), unequal.argmax(axis=1), length), shorter)
        one = name[order][1:] == name[order][:-1]
        step = np.minimum(common, length - 1)
        rows = np.arange(len(common))
        if (one & (common < shorter) & (right[1:][rows, step] < right[:-1][rows, step])).any():
            full = padded(data, middle, size, length)
            order = np.lexsort((size, *full.T[::-1], name))
            right = full[order]
            unequal = right[1:] != right[:-1]
            shorter = np.minimum(size[order][1:], size[order][:-1])
            common = np.minimum(np.where(unequal.any(axis=1), unequal.argmax(axis=1), length), shorter)
            one = name[order][1:] == name[order][:-1]
        common = np.append(-1, np.where(one, common, -1))
        marks = np.zeros(len(order), np.int64)
        for back in range(int(lead.max()) + 1):  # the window that starts so many bytes before the chosen string
            has = (back <= lead[order]) & (back > lead[order] - windows[order])
            part = np.flatnonzero(has)
            if not len(part):
                continue
            run_of = np.cumsum(common < length - back)[part]
            start = middle[order[part]]
            left = suffixes.hashes(start - back, start)
            by = np.lexsort((doc[order[part]], left, run_of))
            part, start = part[by], start[by]
            new = np.append(True, (run_of[by][1:] != run_of[by][:-1]) | (left[by][1:] != left[by][:-1]))
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            same = (padded(data, start - back, np.full(len(part), back), back) == padded(data, start[first] - back, np.full(len(part), back), back)).all(axis=1)
            shared = same & (doc[order[part]] > doc[order[part[first]]])
            marks[order[part[shared]]] |= np.int64(1) << (lead[order[part[shared]]] - back)
        keep = marks != 0
        keys = np.asarray(table.column("key").combine_chunks())
        return answers(block[keep], keys[keep], doc[keep], marks[keep])

    return run


def cut(length: int, routes: int):
    """Step 3, in a block: remove the covered bytes."""

    def run(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        out = {c: [] for c in ("row", "n_bytes", "n_removed", "n_spans", "kept")}
        keys, docs, marks = answered(told)
        known, low = smallest(keys[marks == KNOWN], docs[marks == KNOWN])
        shared, owner, marks = keys[marks > 0], docs[marks > 0], marks[marks > 0]
        parts = list(sampled(table, length, routes))
        here = smallest(np.concatenate([s.key for *_, s in parts]), np.concatenate([ids[s.doc] for _, _, ids, s in parts])) if parts else None
        for data, offsets, ids, s in parts:
            doc = ids[s.doc]
            least = here[1][np.searchsorted(here[0], s.key)]
            if len(known):
                at = np.minimum(np.searchsorted(known, s.key), len(known) - 1)
                least = np.where(known[at] == s.key, np.minimum(low[at], least), least)
            whole = least < doc
            hit, at = found_in(s.key, doc, shared, owner)
            hit = np.flatnonzero(hit & ~whole)
            bits = marks[at[hit], None] >> np.arange(length - SAMPLE + 1) & 1 == 1
            single = (s.first[hit, None] + np.arange(length - SAMPLE + 1))[bits]
            start, end = np.append(s.first[whole], single), np.append(s.last[whole] + length, single + length)
            change = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            before = np.append(0, np.cumsum(gone))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            border = offsets[:-1][offsets[:-1] < len(data)]
            opens[border] = gone[border]
            spans = np.append(0, np.cumsum(opens))
            removed = before[offsets[1:]] - before[offsets[:-1]]
            left = np.append(0, np.cumsum(np.diff(offsets) - removed))
            text = data[~gone].tobytes()
            out["n_bytes"].append(np.diff(offsets))
            out["n_removed"].append(removed)
            out["n_spans"].append(spans[offsets[1:]] - spans[offsets[:-1]])
            out["kept"] += [text[i:j] for i, j in zip(left[:-1], left[1:])]
        counts = {c: pa.array(np.concatenate(out[c]) if out[c] else [], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")}
        ids = table.column("id") if len(table) else pa.array([], pa.int64())
        return pa.table({"id": ids, **counts, "kept": pa.array(out["kept"], pa.binary())})

    return run


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   partitions: int | None = None) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept``, the remaining UTF-8 bytes joined together, which may no
    longer be valid text. Strings never cross documents and are judged on the
    input. Null text has no bytes. Rows with a null id count as the last
    documents; rows of one id don't remove each other's strings. An empty
    table gives no rows. ``length`` is between 22 and 82.
    """
    if not SAMPLE + 2 <= length <= SAMPLE + 62:
        raise ValueError("length must be between 22 and 82")
    spark = docs.sparkSession
    ship_package(spark)
    routes = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    docs = docs.select(F.pmod(F.xxhash64(ids, text_col), F.lit(2 * routes)).cast("int").alias("block"), ids.alias("id"),
                       F.col(text_col).alias("t"))
    entries = docs.groupBy("block").applyInArrow(index(length, routes), "route int, block int, keys binary, docs binary")
    told = entries.groupBy("route").applyInArrow(match, ANSWERS)
    asked = docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(contexts(length, routes), CONTEXTS)
    single = asked.groupBy("route").applyInArrow(shared_windows(length), ANSWERS)
    done = docs.groupBy("block").cogroup(told.unionByName(single).groupBy("block")).applyInArrow(
        cut(length, routes), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_col)
