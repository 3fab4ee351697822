"""A file format that stores token ids as compressed bit or byte planes.

The high bits of token ids are mostly zero and their low bits are close to random, so they compress
better separately. File layout, with all integers little-endian:

- chunks: a fixed number of 32-bit ids each, transposed into planes, one Zstandard frame per plane.
  All-zero planes take no space.
- chunk index: the start offset of each plane of each chunk, then the final end offset (int64).
- document table: document ids, then their token counts (int64).
- trailer: magic bytes, ids per chunk, planes per chunk, token count, document count, index offset.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from slowspot.llm.arrays import lengths_to_offsets

PLANE_COUNTS = {"byte": 4, "bit": 32}

_MAGIC = b"IDPLANE1"
_TRAILER = "<8s5q"


class PlaneWriter:
    """Writes documents to a stream, buffering at most one chunk of token ids."""

    def __init__(self, stream: BinaryIO, chunk_ids: int, planes: str):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._planes = PLANE_COUNTS[planes]
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.zeros(0, "<u4")
        self._offsets = [0]
        self._doc_ids = []
        self._lengths = []

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        pending = np.concatenate([self._pending, token_ids.astype("<u4")])
        flush_size = len(pending) - len(pending) % self._chunk_ids
        for chunk in pending[:flush_size].reshape(-1, self._chunk_ids):
            self._write_chunk(chunk)
        self._pending = pending[flush_size:].copy()

    def finish(self) -> tuple[int, int]:
        """Write the last chunk, indexes and trailer. Return the document and token counts."""
        if len(self._pending):
            self._write_chunk(self._pending)
        for values in (self._offsets, *self._doc_ids, *self._lengths):
            self._stream.write(np.asarray(values, "<i8").tobytes())
        n_docs = sum(map(len, self._lengths))
        n_tokens = sum(int(lengths.sum()) for lengths in self._lengths)
        trailer_fields = (
            self._chunk_ids,
            self._planes,
            n_tokens,
            n_docs,
            self._offsets[-1],
        )
        self._stream.write(struct.pack(_TRAILER, _MAGIC, *trailer_fields))
        return n_docs, n_tokens

    def _write_chunk(self, token_ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(token_ids.view(np.uint8).reshape(-1, 4).T)
        if self._planes == PLANE_COUNTS["bit"]:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        for plane in planes:
            frame = self._compressor.compress(plane.tobytes()) if plane.any() else b""
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader for token ids. Document ``doc_ids[i]`` starts at ``bounds[i]``."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER)
        trailer_offset = max(file.size() - trailer_size, 0)
        trailer = file.read_at(trailer_size, trailer_offset)
        if not trailer.startswith(_MAGIC):
            raise ValueError("Not a complete file of token ids.")
        _, self._chunk_ids, self._planes, self._count, n_docs, index_offset = (
            struct.unpack(_TRAILER, trailer)
        )
        index_data = np.frombuffer(
            file.read_at(trailer_offset - index_offset, index_offset), "<i8"
        )
        self._offsets, doc_table = np.split(index_data, [len(index_data) - 2 * n_docs])
        self.doc_ids = doc_table[:n_docs]
        self.bounds = lengths_to_offsets(doc_table[n_docs:])
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that contain them."""
        first_chunk, offset = divmod(start, self._chunk_ids)
        last_chunk = (min(end, self._count) - 1) // self._chunk_ids
        chunks = [
            self._read_chunk(chunk_index)
            for chunk_index in range(first_chunk, last_chunk + 1)
        ]
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[
            offset : offset + end - start
        ]

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        n_tokens = min(self._chunk_ids, self._count - chunk_index * self._chunk_ids)
        uses_bit_planes = self._planes == PLANE_COUNTS["bit"]
        offsets = self._offsets[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ]
        frames = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = np.zeros(
            (self._planes, (n_tokens + 7) // 8 if uses_bit_planes else n_tokens),
            np.uint8,
        )
        for plane, start, end in zip(
            planes, offsets - offsets[0], offsets[1:] - offsets[0]
        ):
            if end > start:
                plane[:] = np.frombuffer(
                    self._decompressor.decompress(frames[start:end]), np.uint8
                )
        if uses_bit_planes:
            bits = np.unpackbits(planes, axis=1, count=n_tokens)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view("<u4").ravel()
