"""Pack tokenized documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.vocabulary_ids import chunk_ids
from panelcast.session import materialize

#: Partitions whose part-filled windows are packed together once more.
MERGE_FACTOR = 32

BATCH_ROWS = 10_000

PIECE = pa.schema([*((name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                   ("ids", pa.binary())])
PLACED = pa.schema([*PIECE, ("part", pa.int64()), ("window", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
PLACED_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
              "part long, window long, offset long, open boolean")


class OpenWindows:
    """Windows with room left, in a segment tree over remaining capacities.

    Leaf c counts the windows with exactly c free tokens and each inner node the
    windows below it, so the tightest window for a piece is found in log(size)
    steps however many windows are open.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, window: int, free: int) -> None:
        if free:
            self.windows[free].append(window)
            self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room that holds ``length``, with its room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node % 2 or not self.counts[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.windows[free].pop(), free


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Window and offset for each piece, and the free tokens of each window. No piece is longer than ``size``."""
    windows, free_in, placed = OpenWindows(size), [], [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, free = windows.take(lengths[i]) or (len(free_in), size)
        if window == len(free_in):
            free_in.append(size)
        placed[i] = (window, size - free)
        free_in[window] = free - lengths[i]
        windows.put(window, free_in[window])
    return placed, free_in


def cut(doc_id, ids: bytes, size: int, keep_ids: bool) -> Iterator[tuple]:
    """Full windows of a document's ids, then what is left."""
    tokens = len(ids) // 4
    for start in range(0, tokens, size):
        piece = ids[4 * start:4 * (start + size)]
        yield doc_id, start, len(piece) // 4, crc32(piece), tokens, piece if keep_ids else None


def _place(pieces: list[tuple], size: int, last_round: bool) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one partition; finished windows get the first numbers."""
    part = TaskContext.get().partitionId()
    placed, free_in = best_fit_decreasing([p[2] for p in pieces], size)
    is_open = [not last_round and free > 0 for free in free_in]
    number = {window: i for i, window in enumerate(sorted(range(len(free_in)), key=is_open.__getitem__))}
    for at in range(0, len(pieces), BATCH_ROWS):
        rows = [(*piece, part, number[window], offset, is_open[window])
                for piece, (window, offset) in zip(pieces[at:at + BATCH_ROWS], placed[at:at + BATCH_ROWS])]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PLACED)], schema=PLACED)


def pack_documents(df: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, id_column: str = "doc_id",
                   text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Cut whole documents into pieces and pack these into sequences of at most ``size`` tokens.

    Each document is its token ids followed by ``end_id``; a null or empty text is
    the end id alone. Documents over ``size`` tokens first give full windows; what
    is left goes, longest first, to the open window with the least room that holds
    it. Each partition packs its own pieces; those in windows that didn't fill are
    gathered from many partitions and packed again.

    Returns one row per piece: doc_id, start and length (in the document's ids),
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id (numbered from 0 without gaps), offset in the sequence, and with
    ``keep_ids`` the ids themselves in that encoding. Repeated rows and null ids are
    packed like any others; other columns are left out; an empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pieces = chunk_ids(tokenizer_path).encode, []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                pieces += cut(doc_id, encode(text.as_py() or b"") + end, size, keep_ids)
        yield from _place(pieces, size, False)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        yield from _place(pieces, size, True)

    narrow = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    placed = materialize(narrow.mapInArrow(first, PLACED_DDL))
    groups = placed.rdd.getNumPartitions() // MERGE_FACTOR + 1
    loose = placed.where("open").repartitionById(groups, F.floor(F.col("part") / MERGE_FACTOR).cast("int")).select(PIECE.names)
    packed = (placed.where("not open").withColumn("packing", F.lit(0))
              .union(materialize(loose.mapInArrow(again, PLACED_DDL)).withColumn("packing", F.lit(1))))
    counts = packed.groupBy("packing", "part").agg((F.max("window") + 1).alias("windows"))
    before = Window.orderBy("packing", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("packing", "part", F.coalesce(F.sum("windows").over(before), F.lit(0)).alias("base"))
    return packed.join(bases, ["packing", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("window")).alias("sequence_id"),
        "offset", *(["ids"] if keep_ids else []))
