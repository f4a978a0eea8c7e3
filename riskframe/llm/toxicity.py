"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "s t u p i d", "looooser") are treated as a message sent over a
noisy channel. Every character of a suspicious token opens the letters it may
stand for, or none for separators and repeated letters; a Viterbi search picks
the reading that a character model of the whole corpus finds likeliest. The
restored words join the words of the text.

Words are judged by their beginnings of 4 to 7 bytes and as a whole. Beginnings that
stand in toxic documents significantly more often than in others are markers;
a document scores as its strongest marker, or as the toxic share of documents without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.near_duplicates import shingle_sets
from riskframe.llm.textbytes import RangeHash, WHITE_SPACE, blocks, byte_codes, lower_ascii, mix, utf8, words
from riskframe.session import ship_package

#: What digits and signs are written for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il",
            "|": "l", "(": "c", "+": "t"}
SEPARATORS = b" .-_*~'"
#: Symbols of the character model: 0 is the word border, 1-26 are letters, 27-30 share the bytes of other letters.
SYMBOLS = 31
BORDER = 0
#: Log-probability of a separator or a repeated letter that stands for nothing.
SILENT = -0.5
#: Longest beginning of a word that is judged; shorter ones from 4 bytes on.
BEGINNINGS = (4, 5, 6, 7)

SYMBOL = np.zeros(256, np.uint8)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27 + (np.arange(128) & 3)
NOT_LETTER = SYMBOL == 0
IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
IS_SIGN = np.isin(np.arange(256), [ord(c) for c in READINGS])
#: Up to two symbols a byte may be read as; BORDER where there is none.
ALTERNATIVES = np.zeros((256, 2), np.uint8)
ALTERNATIVES[:, 0] = SYMBOL
for _sign, _letters in READINGS.items():
    ALTERNATIVES[ord(_sign), :len(_letters)] = [ord(c) - 96 for c in _letters]


@dataclass
class Model:
    """Character model (log-probability of a symbol after another), markers and scores."""

    letters: np.ndarray
    markers: np.ndarray
    scores: np.ndarray
    unmarked: float


def symbol_pairs(data: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one."""
    x = SYMBOL[lower_ascii(data)].astype(np.int64)
    return np.bincount(x[:-1] * SYMBOLS + x[1:], minlength=SYMBOLS * SYMBOLS)


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probabilities of symbol pairs, counted over every document in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            total = sum((symbol_pairs(part) for _, _, part, _ in blocks(data, offsets)), np.zeros(SYMBOLS * SYMBOLS, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    # One row per pair of symbols, however large the corpus.
    rows = docs.select(text_col).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(SYMBOLS * SYMBOLS)
    for r in rows:
        counts[r["pair"]] += r["n"]
    counts = counts.reshape(SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def suspicious(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of tokens that may be disguised: signs among letters, spaced or repeated letters."""
    begin, end, doc = words(data, offsets, WHITE_SPACE)
    if not len(begin):
        return begin, end, doc
    solid = ~NOT_LETTER[data] | (data >= 48) & (data <= 57)
    strong = solid | np.isin(data, [64, 36])  # a leading @ or $ may be a letter
    place = np.arange(len(data))
    after = np.minimum.accumulate(np.where(strong, place, len(data))[::-1])[::-1]
    before = np.maximum.accumulate(np.where(solid, place, -1))
    begin, end = after[begin], before[end - 1] + 1
    full = end > begin
    begin, end, doc = begin[full], end[full], doc[full]

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(mask))
        return total[end] - total[begin]

    letters, signs, parted = count(~NOT_LETTER[data]), count(IS_SIGN[data]), count(IS_SEPARATOR[data])
    thrice = np.zeros(len(data), bool)
    thrice[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & ~NOT_LETTER[data[2:]]
    odd = (letters > 0) & ((signs > 0) | (count(thrice) > 0) | (parted >= 2) & (2 * parted + 1 >= end - begin))
    # Three or more single characters in a row are one spaced word.
    single = end - begin == 1
    follows = np.append(False, single[1:] & single[:-1] & (doc[1:] == doc[:-1]) & (begin[1:] - end[:-1] <= 2))
    head = np.flatnonzero(single & ~follows)
    tail = np.flatnonzero(single & ~np.append(follows[1:], False))
    long = tail - head >= 2
    return (np.concatenate([begin[odd], begin[head[long]]]), np.concatenate([end[odd], end[tail[long]]]),
            np.concatenate([doc[odd], doc[head[long]]]))


def decode(data: np.ndarray, begin: np.ndarray, end: np.ndarray, letters: np.ndarray) -> list[bytes]:
    """The likeliest reading of every token, by one Viterbi search over all tokens at once."""
    order = np.argsort(begin - end, kind="stable")
    begin, length = begin[order], (end - begin)[order]
    n, low = len(order), np.float32(-1e30)
    score = np.full((n, SYMBOLS), low, np.float32)
    score[:, BORDER] = 0
    back = []
    for step in range(int(length[0]) if n else 0):
        live = int(np.searchsorted(-length, -step, side="left"))
        byte = data[begin[:live] + step]
        old, rows = score[:live], np.arange(live)
        repeated = byte == data[begin[:live] + step - 1] if step else np.zeros(live, bool)
        silent = IS_SEPARATOR[byte] | repeated | (ALTERNATIVES[byte, 0] == BORDER)
        new = np.where(silent[:, None], old + np.float32(SILENT), low)
        came = np.tile(np.arange(SYMBOLS, dtype=np.uint8), (live, 1))
        for symbol in (ALTERNATIVES[byte, 0], ALTERNATIVES[byte, 1]):
            path = old + letters.T[symbol]
            best = path.argmax(axis=1)
            value = np.where(symbol == BORDER, low, path[rows, best])
            better = value > new[rows, symbol]
            new[rows[better], symbol[better]] = value[better]
            came[rows[better], symbol[better]] = best[better] | 128
        score[:live] = new
        back.append(came)
    state = (score + letters[:, BORDER]).argmax(axis=1)
    out = np.zeros((len(back), n), np.uint8)
    for step in range(len(back) - 1, -1, -1):
        came = back[step]
        at = state[:len(came)]
        link = came[np.arange(len(came)), at]
        sent = link >= 128
        out[step, :len(came)] = np.where(sent, at, 0)
        state[:len(came)] = np.where(sent, link & 127, at)
    text = np.where(out > 0, out + 96, 0).astype(np.uint8).T
    found = [b""] * n
    for i, row in zip(order, text):
        found[i] = row[row > 0].tobytes()
    return found


def beginnings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the judged parts of every word, with their documents and the words' numbers."""
    begin, end, doc = words(data, offsets, NOT_LETTER)
    long = end - begin >= BEGINNINGS[0]
    begin, end, doc, word = begin[long], end[long], doc[long], np.arange(long.sum())
    hashes, found = RangeHash(data, byte_codes()), []
    for size in BEGINNINGS:
        has = end - begin >= size
        found.append((hashes(begin[has], begin[has] + size), doc[has], word[has]))
    found.append((~hashes(begin, end), doc, word))
    return tuple(np.concatenate(x) for x in zip(*found))


def features(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word features of the text and of its restored words: hashes, documents, numbers of the words."""
    data = lower_ascii(data)
    plain = beginnings(data, offsets)
    begin, end, doc = suspicious(data, offsets)
    if not len(begin):
        return plain
    read = decode(data, begin, end, letters)
    restored = beginnings(np.frombuffer(b"".join(read), np.uint8), np.append(0, np.cumsum([len(x) for x in read])))
    return np.append(plain[0], restored[0]), np.append(plain[1], doc[restored[1]]), np.append(plain[2], restored[2] + len(data))


def distinct_texts(texts: pa.Array, slots: int = 6) -> np.ndarray:
    """Rows that share none of several minimum shingle hashes; near copies would count one passage many times."""
    low = np.zeros((len(texts), slots), np.uint64)
    for first, end, shingles, counts in shingle_sets(*utf8(texts), 5):
        full, start = counts > 0, np.cumsum(counts) - counts
        for i in range(slots):
            if full.any():
                low[first:end, i][full] = np.minimum.reduceat(mix(shingles + np.uint64(i << 50)), start[full])
    keep = np.arange(len(texts))
    for i in range(slots):
        keep = keep[np.sort(np.unique(low[keep, i], return_index=True)[1])]
    return keep


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
        max_each: int = 5000, evidence: float = 18.0) -> Model:
    """Learn the character model from all documents, and markers from labelled ones.

    At most ``max_each`` documents of each label (1 toxic, 0 not) are used, in
    the order of a hash of their ids; the toxic share comes from all labels. ``evidence`` is the log-likelihood
    ratio a marker needs; the default allows for ten million tried beginnings.
    Null labels and texts are left out. Without labels of both kinds there are no markers.
    """
    ship_package(docs.sparkSession)
    letters = character_model(docs, text_col)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    counts = dict(labels.groupBy("label").count().collect())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    chosen = [labels.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(max_each) for x in (0, 1)]
    # At most 2 * max_each ids.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).where("t is not null")
              .join(F.broadcast(chosen[0].union(chosen[1])), "id"))

    def learn(table: pa.Table) -> pa.Table:
        texts = table.column("t").combine_chunks()
        keep = np.sort(distinct_texts(texts))
        toxic = np.asarray(table.column("label"))[keep] == 1
        total1, total0 = max(1, toxic.sum()), max(1, (~toxic).sum())
        data, offsets = utf8(texts.take(pa.array(keep)))

        def judged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            """Markers among (hash, document) pairs, and their scores."""
            ones = [name[toxic[doc]] for name, doc in found]
            name, n1 = np.unique(np.concatenate(ones), return_counts=True)
            clean, n = np.unique(np.concatenate([name_[~toxic[doc]] for name_, doc in found]), return_counts=True)
            n0 = np.zeros(len(name), np.int64)
            if len(clean):
                at = np.minimum(np.searchsorted(clean, name), len(clean) - 1)
                n0 = np.where(clean[at] == name, n[at], 0)
            rate1, rate0, both = n1 / total1, n0 / total0, (n1 + n0) / (total1 + total0)
            proof = n1 * np.log(rate1 / both) + n0 * np.log(np.maximum(rate0, 1e-12) / both)
            likely0 = (n0 + 3) / (total0 + 3)  # zero cases among n leave rates up to 3/n likely
            score = share * rate1 / (share * rate1 + (1 - share) * likely0)
            pick = (rate1 > rate0) & (proof > evidence) & (score > 0.5)
            return name[pick], score[pick]

        def once(name: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.lexsort((doc, name))
            name, doc = name[order], doc[order]
            new = np.append(True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1]))[:len(name)]
            return name[new], doc[new]

        # First every part of every word is tried. Then each word counts only for its best part,
        # so that a short beginning doesn't take the credit of a whole word.
        found = []
        for first, _, part, at in blocks(data, offsets):
            name, doc, _ = features(part, at, letters)
            found.append(once(name, first + doc))
        marker, score = judged(found)
        found, marked = [(marker[:0], np.zeros(0, np.int64))], np.zeros(len(keep), bool)
        for first, _, part, at in blocks(data, offsets) if len(marker) else []:
            name, doc, word = features(part, at, letters)
            place = np.minimum(np.searchsorted(marker, name), len(marker) - 1)
            hit = marker[place] == name
            name, doc, word, value = name[hit], doc[hit], word[hit], score[place[hit]]
            order = np.lexsort((value, word))
            last = order[np.append(word[order][1:] != word[order][:-1], True)[:len(order)]]
            found.append(once(name[last], first + doc[last]))
        marker, score = judged(found)
        for name, doc in found:
            marked[doc[np.isin(name, marker)]] = True
        # Toxic share of the documents without markers.
        miss1, miss0 = (~marked & toxic).sum() / total1, (~marked & ~toxic).sum() / total0
        rest = share * miss1 / max(1e-9, share * miss1 + (1 - share) * miss0)
        return pa.table({"marker": np.append(marker, np.uint64(0)).view(np.int64), "score": np.append(score, rest)})

    rows = sample.groupBy(F.lit(1).alias("all")).applyInArrow(learn, "marker long, score double").collect()
    markers = np.array([r[0] for r in rows if r[0]], np.int64).view(np.uint64)
    order = np.argsort(markers)
    scores = np.array([r[1] for r in rows if r[0]])
    return Model(letters, markers[order], scores[order], float(next((r[1] for r in rows if not r[0]), share)))


def score(docs: DataFrame, model: Model, *, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add the toxicity of the whole text, from 0 to 1. Null and empty texts score as texts without markers."""
    ship_package(docs.sparkSession)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes if c != out) + f", `{out}` double"
    docs = docs.drop(out)
    # A table of hash bits rules out nearly all words before the exact search.
    table = np.zeros(1 << 20, bool)
    table[model.markers >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(text_col))
            found = np.full(batch.num_rows, model.unmarked)
            for first, end, part, at in blocks(data, offsets):
                name, doc, _ = features(part, at, model.letters)
                maybe = np.flatnonzero(table[name >> np.uint64(44)])
                if len(maybe):
                    place = np.minimum(np.searchsorted(model.markers, name[maybe]), len(model.markers) - 1)
                    hit = model.markers[place] == name[maybe]
                    np.maximum.at(found, first + doc[maybe[hit]], model.scores[place[hit]])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, out])

    return docs.mapInArrow(run, schema)
