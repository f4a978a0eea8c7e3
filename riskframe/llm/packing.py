"""Online packing of tokenized documents into training sequences of fixed length.

Every partition keeps a fixed number of open sequences. Whole sequences are
cut straight from long documents. The rest of a document goes to the open
sequence that it fills best; when it fits none, the fullest one is filled up
with the head of the piece and closed. At the end the open sequences are
merged. What is then left over is cut at powers of two, which need no padding.
Memory is bounded by the open sequences and one batch of documents; no row
leaves its partition.
"""

from __future__ import annotations

import bisect
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.session import ship_package

#: Split pattern of the byte-level vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def byte_level_encoder(tokenizer_file: str):
    """Text to an array of ids, equal to those of a byte-level BPE tokenizer file.

    The vocabulary is loaded into a faster encoder. Texts that its pattern
    engine refuses (very long runs of white space) go to the original one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level vocabularies write each byte as a printable character: printable Latin-1
    # bytes as themselves, the others in order from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_file(tokenizer_file)

    def encode(text: str) -> np.ndarray:
        try:
            return np.asarray(fast.encode_to_numpy(text, allowed_special="all"), np.uint32)
        except BaseException as e:  # the pattern engine reports its limit as a panic, outside Exception
            if isinstance(e, (KeyboardInterrupt, SystemExit)):
                raise
            return np.asarray(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Packer:
    """Deals pieces (document number, start, length) to sequences of ``size`` tokens."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows, self.done = size, windows, 0
        self.open: list[tuple[int, int]] = []  # (free tokens, key), sorted
        self.held: dict[int, list] = {}
        self.keys = 0

    def close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.done, offset)
            offset += piece[2]
        self.done += 1

    def add(self, doc, start: int, length: int) -> Iterator[tuple]:
        while length >= self.size:
            yield from self.close([(doc, start, self.size)])
            start, length = start + self.size, length - self.size
        while length:
            at = bisect.bisect_left(self.open, (length, -1))
            if at == len(self.open) and len(self.open) < self.windows:
                self.keys += 1
                self.held[self.keys] = []
                bisect.insort(self.open, (self.size, self.keys))
                continue
            at = at if at < len(self.open) else 0
            free, key = self.open.pop(at)
            part = min(free, length)
            self.held[key].append((doc, start, part))
            start, length = start + part, length - part
            if free > part:
                bisect.insort(self.open, (free - part, key))
            else:
                yield from self.close(self.held.pop(key))

    def finish(self) -> Iterator[tuple]:
        """Merge what the open sequences hold; the last tokens go to sequences of a power of two."""
        rest = [piece for _, key in self.open for piece in self.held.pop(key)]
        self.open, total = [], sum(piece[2] for piece in rest)
        while total:
            room = min(self.size, 1 << (total.bit_length() - 1))
            total, taken = total - room, []
            while room:
                doc, start, length = rest.pop(0)
                part = min(room, length)
                taken.append((doc, start, part))
                room -= part
                if part < length:
                    rest.insert(0, (doc, start + part, length - part))
            yield from self.close(taken)


def pack(docs: DataFrame, tokenizer_file: str | None = None, *, id_col: str = "doc_id", text_col: str = "text",
         size: int = 1024, windows: int = 64, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; one row per piece.

    A document is its token ids followed by ``end_id``; null text has only the
    latter. ``start`` counts the document's ids before the piece, ``offset`` the
    tokens before it in its sequence, ``ids`` holds the piece as little-endian
    unsigned 32-bit numbers. Repeated rows and repeated or null ids are packed
    as separate documents. An empty table gives no rows. Only the two named
    columns are read. ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in
    the folder named by TOKENIZER_DIR on the executors.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        encode, packer, first = None, Packer(size, windows), TaskContext.get().partitionId() << 33
        ids: dict[int, tuple] = {}  # documents that open sequences still hold
        number = 0

        def table(rows: list[tuple]) -> pa.RecordBatch:
            out = [(ids[n][0], start, length, len(ids[n][1]), first + sequence, offset,
                    ids[n][1][start:start + length].tobytes()) for n, start, length, sequence, offset in rows]
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            encode = encode or byte_level_encoder(path)
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                number += 1
                ids[number] = (doc, np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4"))
                rows += packer.add(number, 0, len(ids[number][1]))
            if rows:
                yield table(rows)
            waiting = {piece[0] for held in packer.held.values() for piece in held}
            ids = {n: ids[n] for n in waiting}
        rows = list(packer.finish())
        if rows:
            yield table(rows)

    return docs.select(id_col, text_col).mapInArrow(run, PIECES)
