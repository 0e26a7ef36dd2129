"""Binary file format for bit-packed token ids, with random access by document or token range.

All numbers are little-endian. File layout:

1. Blocks of ``block_size`` token ids (the last may be shorter), at ``width`` bits per id.
2. The byte offset of each block, plus the end offset of the last, as 64-bit integers.
3. The CRC-32 of each block, as 64-bit integers.
4. The token offset of each document, plus the total token count, as 64-bit integers.
5. Document ids as 64-bit integers, then a null mask with one byte per document (1 means null).
6. A trailer: bit width, block size, block count, document count and magic bytes ``RWTOKEN1``.
"""

from __future__ import annotations

import os
import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from ratewatch.llm.arrays import lengths_to_offsets
from ratewatch.llm.bit_packing import pack, unpack

BLOCK_SIZE = 1 << 16

_MAGIC = b"RWTOKEN1"
_TRAILER = struct.Struct("<IIQQ8s")


class ShardWriter:
    """Streams documents to a shard, buffering only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO, width: int, block_size: int = BLOCK_SIZE):
        self._stream = stream
        self._width = width
        self._block_size = block_size
        self._waiting = np.zeros(0, np.uint32)
        self._block_bytes = []
        self._checksums = []
        self._doc_ids = []
        self._lengths = []
        self.n_ids = 0

    def add(
        self, doc_ids: list[int | None], ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        self._doc_ids += doc_ids
        self._lengths += lengths.tolist()
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_size:
            self._write_block()

    def finish(self) -> dict:
        """Flush the last block, write the index and trailer, and return a file summary."""
        if len(self._waiting):
            self._write_block()
        doc_ids = [doc_id or 0 for doc_id in self._doc_ids]
        index = (
            lengths_to_offsets(self._block_bytes),
            self._checksums,
            lengths_to_offsets(self._lengths),
            doc_ids,
        )
        for section in index:
            self._stream.write(np.array(section, "<i8").tobytes())
        self._stream.write(bytes(doc_id is None for doc_id in self._doc_ids))
        counts = (len(self._checksums), len(doc_ids))
        self._stream.write(
            _TRAILER.pack(self._width, self._block_size, *counts, _MAGIC)
        )
        return {
            "first_doc_id": next(iter(self._doc_ids), None),
            "last_doc_id": next(reversed(self._doc_ids), None),
            "n_documents": len(doc_ids),
            "n_ids": self.n_ids,
        }

    def _write_block(self) -> None:
        block = pack(self._waiting[: self._block_size], self._width)
        self._waiting = self._waiting[self._block_size :]
        self._stream.write(block)
        self._block_bytes.append(len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Reads a shard from a seekable stream. Document ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        index_end = stream.seek(0, os.SEEK_END) - _TRAILER.size
        trailer = self._read(max(index_end, 0), _TRAILER.size)
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        self.width, self._block_size, n_blocks, n_documents, _ = _TRAILER.unpack(
            trailer
        )

        ends = np.cumsum(
            [n_blocks + 1, n_blocks, n_documents + 1, n_documents]
        ).tolist()
        index_size = 8 * ends[-1] + n_documents
        index = self._read(index_end - index_size, index_size)
        sections = np.split(np.frombuffer(index, "<i8", ends[-1]), ends[:-1])
        self._block_offsets, self._checksums, self.offsets, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * ends[-1])
        )

    def document(self, doc_idx: int) -> np.ndarray:
        return self.ids(self.offsets[doc_idx], self.offsets[doc_idx + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.offsets[-1]:
            raise IndexError(
                f"The file has {self.offsets[-1]} ids, not {start} to {stop}."
            )
        first_block, offset_in_block = divmod(int(start), self._block_size)
        blocks = map(
            self._block, range(first_block, (stop - 1) // self._block_size + 1)
        )
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[offset_in_block:][
            : stop - start
        ]

    def _block(self, block_idx: int) -> np.ndarray:
        start, stop = self._block_offsets[block_idx : block_idx + 2].tolist()
        packed = self._read(start, stop - start)
        if zlib.crc32(packed) != self._checksums[block_idx]:
            raise ValueError(f"Block {block_idx} of the token file is damaged.")
        count = min(
            self._block_size, int(self.offsets[-1]) - block_idx * self._block_size
        )
        return unpack(packed, self.width, count)

    def _read(self, start: int, n_bytes: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(n_bytes)
