"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each task streams its documents through a fixed number of open windows (bins). A piece goes to the
best-fit window; if it fits none, the fullest is emitted to make room. Windows still open at the end
are repacked with the leftovers of other tasks in a tree reduction, and the last level consolidates
the remaining windows. Only leftovers are ever shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundlake.llm.batches import map_batches, text_slices
from fundlake.llm.tokens import ID_TYPE, Tokenizer
from fundlake.session import written

_ID_BYTES = ID_TYPE.itemsize
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | {"ids": pa.binary(), "open": pa.bool_()}
)

# A sequence id holds the packer id in its high bits and a per-packer counter in this many low bits.
_COUNT_BITS = 32

_FREE_SPACE_KEY = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    An evicted window with more than ``max_padding`` free slots is filled with a prefix of the piece
    that didn't fit. Set it to ``capacity`` to split only documents longer than a sequence.
    ``fan_in`` is the number of packers whose leftovers are merged in one task.
    """

    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    fan_in: int = 8

    def __post_init__(self):
        if (
            min(self.capacity, self.open_windows, self.max_padding + 1, self.fan_in - 1)
            < 1
        ):
            raise ValueError(f"Impossible layout: {self}")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece | None:
        """Append as much of ``piece`` as fits and return the remainder, if any."""
        num_tokens = min(self.room, piece.length)
        self.pieces.append(piece.part(0, num_tokens))
        self.room -= num_tokens
        return (
            piece.part(num_tokens, piece.length) if num_tokens < piece.length else None
        )


class Packer:
    """Best-fit bin packer with a bounded number of open windows, sorted fullest first."""

    def __init__(self, config: PackingConfig, packer_id: int):
        self._layout = config
        self._next_id = packer_id << _COUNT_BITS
        self._open: list[_Window] = []
        self._rows: list[tuple] = []

    def add(self, piece: Piece) -> None:
        for start in range(0, piece.length, self._layout.capacity):
            self._place(piece.part(start, start + self._layout.capacity))

    def _place(self, piece: Piece) -> None:
        config, windows = self._layout, self._open
        out_of_space = (
            len(windows) == config.open_windows and piece.length > windows[-1].room
        )
        if out_of_space and piece.length < config.capacity:
            fullest = windows.pop(0)
            if fullest.room > config.max_padding:
                piece = fullest.fill(piece)
            self._emit(fullest)
        best_fit = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        window = (
            windows.pop(best_fit)
            if best_fit < len(windows)
            else _Window(config.capacity)
        )
        window.fill(piece)
        if window.room:
            insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            self._emit(window)

    def hand_over(self) -> None:
        """Emit the open windows as leftovers for the next merge level."""
        while self._open:
            self._emit(self._open.pop(0), still_open=True)

    def finish(self) -> None:
        """Fill the fullest windows with pieces from the emptiest, and emit them all."""
        while self._open:
            fullest = self._open.pop(0)
            while self._open and fullest.room > self._layout.max_padding:
                source_pieces = self._open[-1].pieces
                if remainder := fullest.fill(source_pieces.pop()):
                    source_pieces.append(remainder)
                if not source_pieces:
                    self._open.pop()
            self._emit(fullest)

    def _emit(self, window: _Window, still_open: bool = False) -> None:
        offset = 0
        for piece in window.pieces:
            placement = (self._next_id, offset, piece.ids, still_open)
            self._rows.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, *placement)
            )
            offset += piece.length
        self._next_id += 1

    def emitted(self) -> pa.RecordBatch:
        """Return the pieces emitted since the last call and clear the buffer."""
        columns, self._rows = list(zip(*self._rows)) or [()] * len(_PACKED_SCHEMA), []
        return pa.record_batch(list(map(list, columns)), schema=_PACKED_SCHEMA)


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack every token into exactly one piece.

    A piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` in the binary format
    of `tokens`. All sequences but one have at most ``config.max_padding`` free slots.

    A null or empty text yields only ``eos_id``, and a long one spans as many sequences as it needs.
    Every row is packed, including duplicates and rows with a null id. Best-fit ties go to the most
    recently used window. The result is materialized to shared storage, so its sequence ids stay
    stable if an executor is lost.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(config, TaskContext.get().partitionId())
        for batch in batches:
            for row_slice in text_slices(batch[1]):
                encoded = broadcast_tokenizer.value.encode(
                    batch[1][row_slice]
                ).to_pylist()
                for doc_id, ids in zip(batch[0][row_slice].to_pylist(), encoded):
                    packer.add(
                        Piece(doc_id, 0, len(ids) // _ID_BYTES + 1, ids + eos_bytes)
                    )
                yield packer.emitted()
        packer.hand_over()
        yield packer.emitted()

    texts_df = documents.select(col(id_column).cast("long"), text_column)
    levels = [
        written(
            map_batches(texts_df, pack_partition, from_arrow_schema(_PACKED_SCHEMA))
        )
    ]
    while (merged_df := _merge_leftovers(levels[-1].where("open"), config)) is not None:
        levels.append(written(merged_df))
    return reduce(DataFrame.union, levels).where("NOT open").drop("open")


def _merge_leftovers(leftovers: DataFrame, config: PackingConfig) -> DataFrame | None:
    """Repack the open windows of each group of ``fan_in`` packers; return None if there are none."""
    packer_id = shiftright("sequence_id", _COUNT_BITS)
    min_id, max_id = leftovers.agg(F.min(packer_id), F.max(packer_id)).first()
    if min_id is None:
        return None

    def pack_group(group: pa.Table) -> pa.Table:
        packer = Packer(config, max_id + 1 + group["group"][0].as_py())
        longest_first = [
            (name, "descending") for name in ("length", "sequence_id", "offset")
        ]
        for piece in group.sort_by(longest_first).select(Piece._fields).to_pylist():
            packer.add(Piece(**piece))
        if max_id - min_id < config.fan_in:
            packer.finish()
        else:
            packer.hand_over()
        return pa.Table.from_batches([packer.emitted()])

    grouped_df = leftovers.withColumn(
        "group", floor((packer_id - min_id) / config.fan_in)
    )
    return grouped_df.groupBy("group").applyInArrow(
        pack_group, from_arrow_schema(_PACKED_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's unpadded ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
