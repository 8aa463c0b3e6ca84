"""Packing documents into training sequences of a fixed length, with proven bounds.

Documents become pieces of at most ``capacity`` tokens, and pieces are packed
into sequences.  Pieces are dealt into groups; each group packs its own, the
longest first, each into the fullest sequence that still takes it (best-fit
decreasing), and computes a lower bound on the number of sequences from
dual-feasible functions.  Where packing and bound agree, no better packing
exists.  Groups with a gap exchange documents: their sequences with room are
opened, and the pieces are dealt and packed anew, until that saves nothing.  A
proven group opens only its emptiest sequence, so that the last sequences of
many groups can join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowgraph.llm.tokens import encoder
from flowgraph.llm.workspace import Workspace

#: Follows the ids of every document.
END_ID = 0
#: Pieces that one task packs at a time.
GROUP_PIECES = 100_000
#: Sequence numbers are made of the round, the group and the sequence inside the group.
GROUP_BITS, ROUND_BITS = 17, 56

#: Texts that a task turns into ids at a time.
TEXTS_AT_ONCE = 100
PIECE_TYPES = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids": pa.binary()}
PACKED = "key long, length int, sequence_id long, offset int, opened boolean"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The ids of every text and an end id, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids``, unsigned little-endian 32-bit numbers.  Only
    documents longer than ``capacity`` are cut.  All pieces but the first are
    full.  A null text is an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            # Few texts at a time become Python objects, and their pieces leave before the next are read.
            for first_row in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first_row, TEXTS_AT_ONCE)
                pieces = []
                for row, text in enumerate(part.column("text")):
                    ids = np.append(encode(text.as_py() or ""), np.array(END_ID, dtype="<u4"))
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        pieces.append((row, piece, start, stop - start, ids[start:stop].tobytes()))
                rows, *columns = zip(*pieces)
                arrays = [part.column("doc_id").take(pa.array(rows)), *map(pa.array, columns, PIECE_TYPES.values())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *PIECE_TYPES])

    types = [T.IntegerType(), T.LongType(), T.IntegerType(), T.BinaryType()]
    schema = T.StructType([docs.schema["doc_id"], *map(T.StructField, PIECE_TYPES, types)])
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    Dual-feasible functions change the lengths so that whatever fitted into a
    sequence still fits; the sum of the changed lengths then bounds the number.
    Three families are tried with many parameters (Fekete and Schepers, "New
    classes of fast lower bounds for bin packing problems", 2001).
    """
    if not len(lengths):
        return 0
    sizes, counts = np.unique(np.asarray(lengths, dtype=np.int64), return_counts=True)
    bounds = [-(-(sizes @ counts) // capacity)]
    # Small pieces vanish, and pieces that only they could join fill a sequence.
    small = np.arange(1, capacity // 2 + 1)[:, None]
    changed = np.where(sizes > capacity - small, capacity, np.where(sizes < small, 0, sizes))
    bounds.append((-(-(changed @ counts) // capacity)).max())
    # Pieces count by how many of the smallest size they leave room for.
    parts = capacity // small
    changed = np.where(2 * sizes > capacity, parts - (capacity - sizes) // small, np.where(sizes < small, 0, 1))
    bounds.append((-(-(changed @ counts) // parts[:, 0])).max())
    # Lengths are rounded to multiples of a fraction of the capacity.
    for k in range(1, 33):
        exact = (k + 1) * sizes % capacity == 0
        changed = np.where(exact, k * sizes, (k + 1) * sizes // capacity * capacity)
        bounds.append(-(-(changed @ counts) // (k * capacity)))
    return int(max(bounds))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence."""
    sequences, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a sequence has room r
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        if fitting := rooms >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, sequence = capacity, len(room)
            room.append(capacity)
        sequences[piece], offsets[piece] = sequence, capacity - left
        room[sequence] = left - length
        with_room[left - length].append(sequence)
        rooms |= 1 << left - length
    return sequences, offsets, np.array(room, dtype=np.int64)


def _pack_groups(pieces: DataFrame, groups: int, round_: int, capacity: int) -> DataFrame:
    """Deal ``key`` and ``length`` into ``groups`` and pack each; ``opened`` marks what the next round may move."""

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequences, offsets, room = best_fit_decreasing(lengths, capacity)
        proven = len(room) == lower_bound(lengths, capacity)
        opened = np.arange(len(room)) == room.argmax() if proven else np.ones(len(room), dtype=bool)
        number = (round_ << ROUND_BITS) + (int(group[0]) << GROUP_BITS) + sequences
        return rows[["key", "length"]].assign(
            sequence_id=number, offset=offsets, opened=(opened & (room > 0))[sequences]
        )

    group = F.pmod(F.xxhash64(F.lit(round_), "key"), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(pack, PACKED)


def pack_pieces(pieces: DataFrame, capacity: int, work: Workspace, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack ``pieces`` (unique ``key``, ``length`` from 1 to ``capacity``) into few sequences.

    Returns ``key``, ``sequence_id`` and ``offset``; a sequence is filled from
    offset 0 without holes.
    """
    if group_pieces > 1 << GROUP_BITS:
        raise ValueError(f"group_pieces must be at most {1 << GROUP_BITS}")

    def size(packed: DataFrame) -> tuple[int, int]:
        row = packed.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        return row[0], row[1]

    moving, settled = pieces.select("key", "length"), []
    left, used, round_ = moving.count(), None, 0
    while left:
        groups = -(-left // group_pieces)
        packed = work.keep(_pack_groups(moving, groups, round_, capacity), f"packed-{round_}")
        now = size(packed)[1]
        if used is not None and now >= used:
            settled.append(moving)
            break
        moving = packed.where("opened")
        left, used = size(moving)
        if groups == 1 or not left:
            settled.append(packed)
            break
        settled.append(packed.where("NOT opened"))
        round_ += 1
    placed = [packed.select("key", "sequence_id", "offset") for packed in settled]
    if not placed:
        return pieces.select("key", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).alias("offset"))
    return reduce(DataFrame.unionByName, placed)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, content: Column | None = None
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every executor
    can open.  Each document is followed by id 0, so a document with a null or
    empty text is one token.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``sequence_id``, ``offset`` (place in
    the sequence) and ``content``: by default the piece's ids as unsigned
    little-endian 32-bit numbers, or an expression over the column ``ids`` where
    less is enough.  Repeated rows are packed as often as they occur.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = cut_documents(docs, tokenizer, capacity).select(
        F.monotonically_increasing_id().alias("key"),
        "doc_id",
        "piece",
        "start",
        "length",
        (F.col("ids") if content is None else content).alias("content"),
    )
    pieces = work.keep(pieces, "pieces")
    return pieces.join(pack_pieces(pieces, capacity, work), "key").drop("key")
