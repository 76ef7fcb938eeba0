"""Write tokenized documents as flat binary files and read them back.

A part holds consecutive documents in id order in three files: ``.tokens`` with
all token ids as little-endian unsigned integers (16 bits wide if the vocabulary
allows, else 32), ``.offsets`` with the position of each document's first token
and the end as unsigned 64-bit integers, and ``.docs`` with the documents' ids as
signed 64-bit integers. The parts table gives each part's first position in the
whole corpus, a prefix sum over the parts before it.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import create, open_mapped
from panelcast.llm.vocabulary_ids import chunk_ids
from panelcast.session import materialize

NO_ID = -1 << 63
READ_ROWS = 10_000
PARTS = pa.schema([("part", pa.int64()), ("path", pa.string()), ("width", pa.int64()), ("docs", pa.int64()),
                   ("tokens", pa.int64())])
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                  ("ids", pa.binary())])


def write_token_files(df: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Write the token ids of whole texts to ``folder`` in ascending order of document id.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Returns the parts table: part, path (without ending), width (bytes an id),
    docs, tokens and base (tokens in all parts before it). A task that runs again
    writes new files, and the table names only those of the run that counted.
    Rows without an id come first; repeated rows are written each time; an empty
    table gives no files and no parts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}"
        ids_of = chunk_ids(tokenizer_path)
        width = 2 if max(ids_of.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, docs, offsets, out = end_id.to_bytes(4, "little"), array("q"), array("Q", [0]), None
        for batch in batches:
            out = out or create(path + ".tokens")
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(ids_of.encode(text.as_py() or b"") + end, "<u4")
                out.write(ids.astype(f"<u{width}").tobytes())
                docs.append(NO_ID if doc_id is None else doc_id)
                offsets.append(offsets[-1] + len(ids))
        if out:
            out.close()
            for ending, values in ((".offsets", np.array(offsets, "<u8")), (".docs", np.array(docs, "<i8"))):
                with create(path + ending) as file:
                    file.write(values.tobytes())
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "width": width, "docs": len(docs),
                                               "tokens": offsets[-1]}], schema=PARTS)

    rows = df.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = materialize(ordered.mapInArrow(write, "part long, path string, width long, docs long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the files that a parts table names.

    doc_id, start (tokens before the document in the whole corpus), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, with
    ``with_ids``, the ids in that encoding.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with (open_mapped(row["path"] + ".docs") as docs, open_mapped(row["path"] + ".offsets") as offsets,
                  open_mapped(row["path"] + ".tokens") as tokens):
                doc_ids, bounds = np.frombuffer(docs.read(), "<i8"), np.frombuffer(offsets.read(), "<u8").tolist()
                for at in range(0, row["docs"], READ_ROWS):
                    found = []
                    for i in range(at, min(at + READ_ROWS, row["docs"])):
                        n = bounds[i + 1] - bounds[i]
                        data = np.frombuffer(tokens.read(n * row["width"]), f"<u{row['width']}").astype("<u4").tobytes()
                        doc_id = int(doc_ids[i])
                        found.append((None if doc_id == NO_ID else doc_id, row["base"] + bounds[i], n, crc32(data),
                                      data if with_ids else None))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), READ)], schema=READ)

    # Each part is a task of its own, however little the table of parts holds.
    last = parts.agg(F.max("part")).first()[0] or 0
    spread = parts.repartitionById(last + 1, F.col("part").cast("int"))
    read_back = spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return read_back if with_ids else read_back.drop("ids")
