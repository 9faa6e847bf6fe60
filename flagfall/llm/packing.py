"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece has size class ``k`` if ``k`` pieces of its length fit in a sequence and ``k + 1`` do not. A
sequence of that class holds exactly ``k`` pieces, so no search or coordination between tasks is
needed: each task packs its own documents in a streaming pass, and tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.llm.batches import rebatch_by_text_size
from flagfall.llm.shipping import broadcast_with_code
from flagfall.llm.tokenizing import Encoder

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary,
    sequence_id long, offset long, size_class int"""

_PIECES_PER_BATCH = 2_048
_TEXT_BYTES_PER_BATCH = 4 * 2**20


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 2048,
    num_classes: int = 16,
    max_waste: float = 0.02,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A document is its token ids followed by ``eos_token_id``, ``doc_tokens`` in total. A piece holds
    ``length`` of them from index ``start``, stored in ``ids`` as little-endian 32-bit integers, and
    is placed at ``offset`` in ``sequence_id``. Sequence ids are unique but not consecutive.

    A document is split if it is longer than a sequence, or if its slot would waste more than
    ``max_waste`` of its length. Padding therefore stays below that fraction, plus ``num_classes``
    tokens per sequence and one partial sequence per task. Pieces in the last size class, the
    shortest, are concatenated.

    A null or empty text yields only ``eos_token_id``. Every row is packed, including duplicates and
    rows with a null id, and empty input gives empty output. Each partition is sorted by id and
    text, so a retried task produces the same sequences.
    """
    if not 1 <= num_classes <= capacity:
        raise ValueError("there must be from 1 to capacity classes")
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_file))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize_batches(batches, encoder.value, eos_token_id)
        rows = _Packer(capacity, num_classes, max_waste).pack(documents)
        while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    texts = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    base_sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    pieces = texts.mapInArrow(pack_partition, schema)
    return pieces.withColumn("sequence_id", base_sequence_id + F.col("sequence_id"))


@dataclass
class _Piece:
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def split(self, index: int) -> tuple[_Piece, _Piece]:
        head = _Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:index])
        return head, _Piece(
            self.doc_id, self.doc_tokens, self.start + index, self.ids[index:]
        )

    def row(self, *placement: int) -> tuple:
        return (
            self.doc_id,
            self.start,
            len(self),
            self.doc_tokens,
            self.ids.tobytes(),
            *placement,
        )


class _Packer:
    """Per-task packer that buffers fewer than ``k`` pending pieces for each size class ``k``."""

    def __init__(self, capacity: int, num_classes: int, max_waste: float) -> None:
        self.capacity = capacity
        self.last_class = num_classes
        self.max_waste = max_waste
        self.sequence_ids = count()
        self.waiting: dict[int, list[_Piece]] = defaultdict(list)
        self.filling, self.filled = -1, capacity

    def pack(self, documents: Iterable[_Piece]) -> Iterator[tuple]:
        for document in documents:
            for piece in self._cut(document):
                yield from self._place(piece)
        for pending_pieces in self.waiting.values():
            for piece in pending_pieces:
                yield from self._lay_end_to_end(piece)

    def _class_of(self, piece: _Piece) -> int:
        return min(self.capacity // len(piece), self.last_class)

    def _cut(self, remainder: _Piece) -> Iterator[_Piece]:
        """Split off pieces that fill the next smaller slot until the rest meets the waste limit."""
        while (size_class := self._class_of(remainder)) < self.last_class:
            max_slot_size = len(remainder) + self.max_waste * remainder.doc_tokens
            if size_class and self.capacity // size_class <= max_slot_size:
                break
            head, remainder = remainder.split(self.capacity // (size_class + 1))
            yield head
        yield remainder

    def _place(self, piece: _Piece) -> Iterator[tuple]:
        size_class = self._class_of(piece)
        if size_class == self.last_class:
            yield from self._lay_end_to_end(piece)
            return
        self.waiting[size_class].append(piece)
        if len(self.waiting[size_class]) == size_class:
            sequence_id, offset = next(self.sequence_ids), 0
            for pending_piece in self.waiting.pop(size_class):
                yield pending_piece.row(sequence_id, offset, size_class)
                offset += len(pending_piece)

    def _lay_end_to_end(self, remainder: _Piece) -> Iterator[tuple]:
        while len(remainder):
            if self.filled == self.capacity:
                self.filling, self.filled = next(self.sequence_ids), 0
            head, remainder = remainder.split(self.capacity - self.filled)
            yield head.row(self.filling, self.filled, self.last_class)
            self.filled += len(head)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_token_id: int
) -> Iterator[_Piece]:
    # Spark already runs one task per core, and each tokenizer thread uses additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    eos = np.array([eos_token_id], "<u4")
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield _Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))
