"""Packing documents into training sequences: bounded-space online best fit.

Each task keeps a fixed number of open windows. What is left of a document after whole windows goes to the open
window that it fills best. When none has room, the fullest is topped up with the front of the piece and emitted, so
no emitted window has padding. At its end a task merges its open windows, which leaves one short window; short
windows of many tasks then merge in turn.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import SharedTables

ID_BYTES = 4
END = bytes(ID_BYTES)
#: Short windows that one task merges; their tokens fill 4 MB at most.
MERGED_WINDOWS = 1000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabulary files write for bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class WordIds:
    """Token ids of texts, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        alphabet = byte_alphabet()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, word)): rank for word, rank in content["model"]["vocab"].items()
                 if word not in added and all(x in alphabet for x in word)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def of_text(self, text: str) -> bytes:
        """Ids of ``text``, in which the vocabulary's added tokens, such as an end of text, count as one token each."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class Windows:
    """Open windows of ``size`` tokens; pieces are (doc_id, start, doc_tokens, ids)."""

    def __init__(self, size: int, open_windows: int, emit: Callable[[list], None]):
        self.size, self.emit, self.open = size, emit, [[0, []] for _ in range(open_windows)]

    def add(self, doc_id: int | None, ids: bytes, start: int = 0, doc_tokens: int | None = None) -> None:
        size, at = self.size * ID_BYTES, 0
        doc_tokens = doc_tokens or len(ids) // ID_BYTES
        piece = lambda a, b: (doc_id, start + a // ID_BYTES, doc_tokens, ids[a:b])
        while len(ids) - at >= size:
            self.emit([piece(at, at + size)])
            at += size
        while at < len(ids):
            fits = [w for w in self.open if w[0] + len(ids) - at <= size]
            window = max(fits or self.open, key=lambda w: w[0])
            end = min(len(ids), at + size - window[0])
            window[1].append(piece(at, end))
            window[0] += end - at
            at = end
            if window[0] == size:
                self.emit(window[1])
                window[:] = [0, []]

    def close(self) -> list:
        """Merge the open windows into one; returns its pieces."""
        windows, self.open = self.open, [[0, []]]
        for _, pieces in sorted(windows, key=lambda w: -w[0]):
            for doc_id, start, doc_tokens, ids in pieces:
                self.add(doc_id, ids, start, doc_tokens)
        return self.open[0][1]


def rows_of(pieces: list, sequence_id: int, keep_ids: bool = False) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in pieces:
        n = len(ids) // ID_BYTES
        yield doc_id, start, n, zlib.crc32(ids), doc_tokens, sequence_id, offset, ids if keep_ids else None
        offset += n


def packer(path: str, size: int, open_windows: int):
    """A function for mapInArrow: documents to pieces. Those of the task's last, short window keep their ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*[(x.split()[0], pa.int64()) for x in PIECE.split(", ")], ("ids", pa.binary())])
        words, full = WordIds(path), []
        number = TaskContext.get().partitionId() << 32
        windows = Windows(size, open_windows, full.append)

        def emitted(last: list | None = None) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in full:
                rows += rows_of(pieces, number)
                number += 1
            rows += rows_of(last or [], number, keep_ids=True)
            full.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, f.type) for x, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                windows.add(doc_id, words.of_text(text.as_py() or "") + END)
            yield emitted()
        yield emitted(windows.close())

    return pack


def merger(size: int, first_id: int):
    """A function for applyInPandas: the pieces of many short windows to full windows and one short one."""

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        full = []
        windows = Windows(size, 1, full.append)
        for row in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            windows.add(None if pd.isna(row.doc_id) else int(row.doc_id), row.ids, row.start, row.doc_tokens)
        last = windows.close()
        # A window whose length is a power of two needs no padding, so the short one is cut into such lengths.
        while last:
            left = sum(len(x[3]) for x in last) // ID_BYTES
            part = Windows(1 << (left.bit_length() - 1), 1, full.append)
            for doc_id, start, doc_tokens, ids in last:
                part.add(doc_id, ids, start, doc_tokens)
            last = part.close()
        number = first_id + (int(pieces["group"].iloc[0]) << 32)
        rows = [row[:-1] for i, x in enumerate(full) for row in rows_of(x, number + i)]
        return pd.DataFrame(rows, columns=[x.split()[0] for x in PIECE.split(", ")]).astype({"doc_id": "Int64"})

    return merge


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 1024,
                   open_windows: int = 8) -> DataFrame:
    """Pieces of all ``docs`` in sequences of at most ``size`` tokens, a power of two.

    A document is the byte-level token ids of its text and then id 0; a null or empty text is that id alone. Each id
    is in exactly one piece: doc_id, start (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (in the sequence). Sequences are full,
    but for a few per thousand tasks whose lengths are smaller powers of two. Rows that repeat a doc_id are documents
    of their own. ``tokenizer`` is a vocabulary file, byte_bpe_50k.json in the folder TOKENIZER_DIR by default; all
    executors need it at that path. Only doc_id and text are read.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = SharedTables(docs.sparkSession, "packing")
    pieces = shared.write(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packer(tokenizer, size, open_windows), f"{PIECE}, ids binary"), "pieces")
    group = F.floor(F.shiftright("sequence_id", 32) / MERGED_WINDOWS)
    short = pieces.where("ids is not null").withColumn("group", group)
    return pieces.where("ids is null").drop("ids").unionByName(
        short.groupBy("group").applyInPandas(merger(size, 1 << 62), PIECE))
