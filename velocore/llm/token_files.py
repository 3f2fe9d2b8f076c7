"""Token ids of a corpus as flat files that training code maps into memory.

A folder holds, for each part ``NNNNN`` of the corpus in ascending ``doc_id`` order:

- ``NNNNN.ids``: the ids of its documents one after another, little-endian
  unsigned integers of 16 bits if the vocabulary fits, else 32;
- ``NNNNN.offsets``: 64-bit integers, where each document's ids begin in the
  part, and where the last one ends;
- ``NNNNN.docs``: the 64-bit ``doc_id`` of each document.

``index.json`` names the integer type and gives each part's base, the number of
ids in all parts before it.  The folder must be one that every machine mounts
under the same path, as memory maps need plain files.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocore.llm.common import CHUNK_BYTES, chunks, partitions_of, whole_text
from velocore.llm.tokens import encoder

#: Stands for a null doc_id in the ``.docs`` files.
NO_ID = np.iinfo(np.int64).min
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def local_path(folder: str) -> str:
    """The plain path of a mounted folder given as a path or ``file:`` URI."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return url.path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write the files described above into ``folder``.

    ``end_id`` follows every document.  A null text is encoded as the empty text.
    Rows with a null doc_id come first, rows with equal doc_ids stay separate
    documents in the order of their texts, and other columns are ignored.  An
    empty table gives an index without parts.  A task writes its files under
    names of its own and renames them at the end, so a repeated task does no harm.
    """
    folder = local_path(folder)
    os.makedirs(folder, exist_ok=True)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encode = encoder(tokenizer)
        part = f"{task.partitionId():05d}"
        names = {kind: f"{folder}/.{part}-{task.taskAttemptId()}.{kind}" for kind in ("ids", "offsets", "docs")}
        total = 0
        with open(names["ids"], "wb") as ids, open(names["offsets"], "wb") as offsets, open(names["docs"], "wb") as ids_of:
            offsets.write(np.int64(0).tobytes())
            end = np.array([end_id], encode.dtype).tobytes()
            for batch in chunks(batches, "text"):
                encoded = encode.encode(batch["text"].to_pylist())
                ends = total + np.cumsum([len(x) // encode.dtype.itemsize + 1 for x in encoded], dtype=np.int64)
                ids.write(end.join([*encoded, b""]))
                offsets.write(ends.astype("<i8").tobytes())
                ids_of.write(batch["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                total = int(ends[-1])
        if total:
            for kind, name in names.items():
                os.replace(name, f"{folder}/{part}.{kind}")
            yield pa.RecordBatch.from_pydict({"part": [part], "n_ids": [total]})
        else:
            for name in names.values():
                os.remove(name)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
        .repartitionByRange(partitions_of(docs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # One row per part, a number that the session sets.
    parts = sorted(ordered.mapInArrow(write_part, "part string, n_ids long").collect())
    bases = np.cumsum([0, *(p["n_ids"] for p in parts)]).tolist()
    index = {
        "dtype": encoder(tokenizer).dtype.str,
        "parts": [{"part": p["part"], "base": base} for p, base in zip(parts, bases)],
        "n_ids": bases[-1],
    }
    with open(f"{folder}/index.json", "w") as out:
        json.dump(index, out)


def read_part(folder: str, part: str, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's ids, offsets and doc_ids, mapped from its files."""
    return tuple(
        np.memmap(f"{local_path(folder)}/{part}.{kind}", dtype=t, mode="r")
        for kind, t in (("ids", dtype), ("offsets", "<i8"), ("docs", "<i8"))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before; ``ids`` are the document's
    own as little-endian unsigned 32-bit integers.  One task reads each part.
    """
    with open(f"{local_path(folder)}/index.json") as file:
        index = json.load(file)
    parts, dtype = index["parts"], index["dtype"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch["id"].to_pylist():
                ids, offsets, doc_ids = read_part(folder, parts[i]["part"], dtype)
                a = 0
                while a < len(doc_ids):
                    # As many whole documents as fit, or one that is longer.
                    b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_BYTES // 4, side="right")) - 1)
                    ends = np.asarray(offsets[a : b + 1])
                    ids_here = ids[ends[0] : ends[-1]].astype("<u4")
                    cuts = ends - ends[0]
                    docs_here = np.asarray(doc_ids[a:b])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(docs_here, mask=docs_here == NO_ID),
                            pa.array(ends[:-1] + parts[i]["base"]),
                            pa.array(np.diff(ends)),
                            pa.array([ids_here[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    a = b

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, DOCUMENT_SCHEMA)
