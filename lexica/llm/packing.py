"""Token ids of documents packed into fixed-length training sequences.

Each task keeps a fixed number of open sequences.  A document's full stretches
of ``length`` ids become sequences at once; what remains goes into the open
sequence that it fills best.  When it fits none, the fullest one is topped up
with its first ids and emitted.  At the end of a partition the open sequences
are merged by cutting, which leaves less than one sequence.  These rests are
merged in the same way, those of many partitions at a time, until one is left
for the whole table; it is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lexica.llm.storage import stored
from lexica.llm.tokens import encode, id_lists

OPEN_SEQUENCES = 64  # per task
MERGED_PARTS = 1000  # partitions whose rests one task merges
SEQUENCES_PER_PART = 1 << 40  # sequence ids of different partitions never meet,
SEQUENCES_PER_LEVEL = 1 << 35  # nor do those of a partition and of merged rests
BATCH_PIECES = 512

PIECE_TYPES = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
    "offset": pa.int64(), "ids": pa.binary(), "part": pa.int64(), "rest": pa.bool_(),
}
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, "
    "part bigint, rest boolean"
)

Piece = tuple[int | None, int, int, np.ndarray]  # document, start in it, its number of ids, these ids


def cut(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` ids of a list of pieces, and the rest."""
    for place, (doc_id, start, total, ids) in enumerate(pieces):
        if len(ids) > length:
            head = [(doc_id, start, total, ids[:length])] if length else []
            return pieces[:place] + head, [(doc_id, start + length, total, ids[length:]), *pieces[place + 1 :]]
        length -= len(ids)
    return pieces, []


def cut_up(pieces: list[Piece], length: int, last: bool) -> Iterator[list[Piece]]:
    """Sequences of ``length`` ids, then the rest: as one shorter sequence, or in powers of two if ``last``."""
    remaining = sum(len(piece[3]) for piece in pieces)
    while remaining:
        size = length if remaining >= length else 1 << (remaining.bit_length() - 1) if last else remaining
        sequence, pieces = cut(pieces, size)
        remaining -= size
        yield sequence


def pack(documents: Iterator[tuple[int | None, np.ndarray]], length: int, open_sequences: int,
         last: bool = True) -> Iterator[list[Piece]]:
    """Yield sequences of ``length`` ids, then the rest (see ``cut_up``); every id of every document is in exactly one."""
    rooms: list[tuple[int, int]] = []  # free ids and number of each open sequence, ascending
    opened: dict[int, list[Piece]] = {}
    number = 0
    for doc_id, ids in documents:
        full = len(ids) - len(ids) % length
        for start in range(0, full, length):
            yield [(doc_id, start, len(ids), ids[start : start + length])]
        piece = (doc_id, full, len(ids), ids[full:])
        while size := len(piece[3]):
            best = bisect_left(rooms, (size, -1))
            if best < len(rooms):
                room, at = rooms.pop(best)
            elif len(rooms) < open_sequences:
                room, at, number = length, number, number + 1
                opened[at] = []
            else:
                room, at = rooms.pop(0)
            (head,), rest = cut([piece], room)
            opened[at].append(head)
            if room > size:
                insort(rooms, (room - size, at))
            else:
                yield opened.pop(at)
            piece = rest[0] if rest else (doc_id, 0, 0, ids[:0])
    yield from cut_up([piece for _, at in rooms for piece in opened[at]], length, last)


def _sequence_rows(sequence: list[Piece], length: int, part: int, number: int) -> Iterator[tuple]:
    """The values of PIECE_TYPES for each piece of a sequence."""
    offset, size = 0, sum(len(piece[3]) for piece in sequence)
    for doc_id, start, total, ids in sequence:
        yield doc_id, start, len(ids), total, part * SEQUENCES_PER_PART + number, offset, ids.tobytes(), part, size < length
        offset += len(ids)


def _columns(rows: list[tuple]) -> dict[str, pa.Array]:
    return {name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(PIECE_TYPES.items())}


def merged_rests(rests: DataFrame, length: int, level: int, last: bool) -> DataFrame:
    """Sequences from the rests of ``MERGED_PARTS`` partitions at a time; each group again leaves at most one rest."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("offset", "ascending")])
        values = (table[name].to_pylist() for name in ("doc_id", "start", "doc_tokens", "ids"))
        pieces = [(doc_id, start, total, np.frombuffer(ids, "<u4")) for doc_id, start, total, ids in zip(*values)]
        part, first = key[0].as_py(), level * SEQUENCES_PER_LEVEL
        return pa.table(_columns([
            row for number, sequence in enumerate(cut_up(pieces, length, last))
            for row in _sequence_rows(sequence, length, part, first + number)
        ]))

    return rests.groupBy(F.floor(F.col("part") / MERGED_PARTS).alias("group")).applyInArrow(merge, PIECE_SCHEMA)


def packed_pieces(docs: DataFrame, vocabulary: bytes, length: int = 1024, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Like ``pack_documents``, with ``ids`` as little-endian unsigned 32-bit integers in one binary value."""

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def documents():
            nonlocal part
            for batch in batches:
                part = batch["part"][0].as_py() if len(batch) else part
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    yield doc_id.as_py(), encode(text.as_py(), vocabulary)

        rows: list[tuple] = []
        for number, sequence in enumerate(pack(documents(), length, open_sequences, last=False)):
            rows.extend(_sequence_rows(sequence, length, part, number))
            if len(rows) >= BATCH_PIECES:
                yield pa.record_batch(_columns(rows))
                rows = []
        if rows:
            yield pa.record_batch(_columns(rows))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.spark_partition_id().alias("part"))
    packed = stored(texts.mapInArrow(sequences, PIECE_SCHEMA), "packed-pieces")
    finished, rests = packed.where("not rest"), packed.where("rest")
    last_part, level = rests.agg(F.max("part")).first()[0], 0
    while last_part is not None:
        last, level = last_part < MERGED_PARTS, level + 1
        merged = stored(merged_rests(rests, length, level, last), "merged-rests")
        finished = finished.unionByName(merged if last else merged.where("not rest"))
        rests, last_part = merged.where("rest"), None if last else last_part // MERGED_PARTS
    return finished.drop("part", "rest")


@F.arrow_udf(ArrayType(IntegerType()))
def _id_arrays(ids: pa.Array) -> pa.Array:
    return id_lists([np.frombuffer(x.as_buffer(), "<u4") for x in ids])


def pack_documents(docs: DataFrame, vocabulary: bytes, length: int = 1024,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences; one row per piece of a document.

    ``start`` is the piece's place among its document's ids, ``offset`` its place
    in the sequence ``sequence_id``.  Only the last few sequences of the whole table are shorter than ``length``.
    A null text is an empty one and adds only the end id; repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    return packed_pieces(docs, vocabulary, length, open_sequences).withColumn("ids", _id_arrays("ids"))
