"""Languages of mixed texts: per-word scores joined to spans by a Viterbi search.

Languages are learned from labelled texts: how often each string of four
bytes occurs in their words, and which scripts they use. A word's script leaves
only the languages written in it; its strings score those. A Viterbi search over
the words then labels spans, where each change of language costs a fixed
penalty, so a single odd word does not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textbytes import blocks, lower_ascii, utf8, words
from riskframe.session import ship_package

#: Strings are counted in this many hashed cells.
CELLS = 1 << 16
#: First code points of Unicode ranges, by script; ranges of one script may repeat.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
           (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"),
           (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"),
           (0x0F00, "tibetan"), (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other")]
STARTS = np.array([s for s, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])
#: A language is written in a script that starts at least this share of its words.
SCRIPT_SHARE = 0.01

BYTES = np.arange(256)
NOT_LETTER = ~((BYTES >= 65) & (BYTES <= 90) | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128))


@dataclass
class Model:
    """Log-probabilities of strings by cell and language, and the scripts of each language."""

    names: list[str]
    strings: np.ndarray
    written: np.ndarray


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of the strings that start at each byte of a word; the words' starts in them, documents and scripts."""
    data = lower_ascii(data)
    begin, end, doc = words(data, offsets, NOT_LETTER)
    inside = np.append(np.where(NOT_LETTER[data], 0, data), np.zeros(4, np.uint8)).astype(np.uint32)
    value = np.zeros(len(data), np.uint32)
    for i, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)):
        # Strings stop at the first byte that is no letter.
        live = inside[i:i + len(data)] if i == 0 else np.where(live > 0, inside[i:i + len(data)], 0)
        value = value * np.uint32(31) ^ live * np.uint32(factor)
    first = np.zeros(len(data), bool)
    first[begin] = True
    value = (value ^ first * np.uint32(0x165667B1)) * np.uint32(0x9E3779B1)
    letter = ~NOT_LETTER[data]
    cells = (value[letter] >> np.uint32(16)).astype(np.int64)
    starts = np.cumsum(end - begin) - (end - begin)
    a, b, c = (inside[begin + i] for i in range(3))
    code = np.where(a < 128, a, np.where(a < 224, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63))
    code = np.where(a >= 240, 0x20000, code)
    return cells, starts, doc, SCRIPT_OF[np.searchsorted(STARTS, code, side="right") - 1]


def fit(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", max_each: int = 3000) -> Model | None:
    """Learn from labelled texts, at most ``max_each`` of each language in the order of a hash of their ids.

    Rows without text or language are left out. None if nothing is left.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("h"), F.col(text_col).alias("t"))
    counts = rows.groupBy("lang").count().collect()  # one row a language
    # The smallest hashes of a language are its sample; a bit more than the wanted share is read, then cut.
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, max_each / r[1]))]) if counts else None
    if share is None:
        return None
    sample = rows.where((F.col("h") / F.lit(2.0 ** 64) + 0.5) <= share[F.col("lang")])

    def count(table: pa.Table) -> pa.Table:
        total, scripts = np.zeros(CELLS, np.int64), np.zeros(len(NAMES), np.int64)
        data, offsets = utf8(table.column("t"))
        for _, _, part, at in blocks(data, offsets):
            cells, _, _, script = parts(part, at)
            total += np.bincount(cells, minlength=CELLS)
            scripts += np.bincount(script, minlength=len(NAMES))
        return pa.table({"lang": [table.column("lang")[0].as_py()], "cells": pa.array([total.tobytes()], pa.binary()),
                         "scripts": pa.array([scripts.tobytes()], pa.binary())})

    found = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, cells binary, scripts binary").collect())
    if not found:
        return None
    cells = np.stack([np.frombuffer(r["cells"], np.int64) for r in found], axis=1) + 0.5
    scripts = np.stack([np.frombuffer(r["scripts"], np.int64) for r in found])
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model([r["lang"] for r in found], np.log(cells / cells.sum(axis=0)).astype(np.float32), written)


def word_scores(data: np.ndarray, offsets: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Score of every word in every language, relative to its best, and the words' documents."""
    cells, starts, doc, script = parts(data, offsets)
    if not len(starts):
        return np.zeros((0, len(model.names)), np.float32), doc
    total = np.add.reduceat(model.strings[cells], starts, axis=0)
    allowed = model.written.T[script]
    total = np.where(allowed | ~allowed.any(axis=1, keepdims=True), total, total.min() - 50)
    return total - total.max(axis=1, keepdims=True), doc


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language number of every word: Viterbi over all documents side by side, longest first."""
    order = np.argsort(-counts, kind="stable")
    start = (np.cumsum(counts) - counts)[order]
    sizes = -counts[order]
    steps = int(-sizes[0]) if len(sizes) else 0
    live = np.searchsorted(sizes, -np.arange(steps), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.empty(scores.shape, np.uint8)
    stay = np.arange(scores.shape[1], dtype=np.uint8)
    for t in range(steps):
        n = live[t]
        old, at = value[:n], start[:n] + t
        best = old.argmax(axis=1)
        top = old[np.arange(n), best][:, None] - np.float32(penalty)
        came[at] = np.where(old >= top, stay, best[:, None].astype(np.uint8))
        value[:n] = np.maximum(old, top) + scores[at]
    state = value.argmax(axis=1)
    out = np.empty(len(scores), np.uint8)
    for t in range(steps - 1, -1, -1):
        n = live[t]
        at = start[:n] + t
        out[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return out


def identify(docs: DataFrame, model: Model | None, *, text_col: str = "text", penalty: float = 12.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` for the whole text.

    ``lang_spans`` lists (lang, words) in the order of the text; ``lang_pred``
    is the language of most words and ``lang_score`` its share of them. Null
    texts, texts without a letter and, without a model, all texts are ``und`` with score 0
    and no spans. Other columns pass through.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "lang_score", "lang_spans")
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes)
    schema += ", lang_pred string, lang_score double, lang_spans array<struct<lang: string, words: long>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = model.names if model else ["und"]
        for batch in batches:
            n = batch.num_rows
            data, offsets = utf8(batch.column(text_col))
            found = [(s, first + doc) for first, _, part, at in blocks(data, offsets) for s, doc in [word_scores(part, at, model)]] if model else []
            scores = np.concatenate([s for s, _ in found]) if found else np.zeros((0, len(names)), np.float32)
            doc = np.concatenate([d for _, d in found]) if found else np.zeros(0, np.int64)
            counts = np.bincount(doc, minlength=n)
            # Bytes above 127 may be signs; only texts without ASCII letters can consist of these alone.
            plain = np.bincount(np.repeat(np.arange(n), np.diff(offsets))[~NOT_LETTER[data] & (data < 128)], minlength=n)
            for i in np.flatnonzero((counts > 0) & (plain == 0)):
                if not any(c.isalpha() for c in batch.column(text_col)[int(i)].as_py()):
                    counts[i] = 0
            has = counts[doc] > 0
            scores, doc = scores[has], doc[has]
            label = label_words(scores, counts, penalty)
            votes = np.bincount(doc * len(names) + label, minlength=n * len(names)).reshape(n, len(names))
            best, share = votes.argmax(axis=1), votes.max(axis=1) / np.maximum(counts, 1)
            head = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (doc[1:] != doc[:-1]))[:len(label)])
            names_array = pa.array(names, pa.string())
            span = pa.StructArray.from_arrays([names_array.take(pa.array(label[head])), pa.array(np.diff(np.append(head, len(label))), pa.int64())], ["lang", "words"])
            cuts = pa.array(np.append(0, np.cumsum(np.bincount(doc[head], minlength=n))), pa.int32())
            pred = pa.array([names[b] if c else "und" for b, c in zip(best, counts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pred, pa.array(share, pa.float64()), pa.ListArray.from_arrays(cuts, span)],
                                             [*batch.schema.names, "lang_pred", "lang_score", "lang_spans"])

    return docs.mapInArrow(run, schema)
