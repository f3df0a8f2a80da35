"""File format for token ids: blocks are transposed into independently compressed byte planes.

All integers are little-endian. A file consists of:

1. Chunks. Each holds one block of ``block_ids`` ids (the last may hold fewer) as one zstandard
   frame per plane: first the lowest byte of every id, then the next byte of every id, and so on.
2. The chunk index: the compressed size of every plane of every chunk, as 32-bit integers.
3. The trailer: the number of ids (64 bits), ``block_ids`` and the number of planes (32 bits each),
   and the eight magic bytes ``IDPLANE1``.

Any range of ids can be read by decoding only the chunks it overlaps.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from fleetmeter.llm.batches import lengths_to_offsets

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QII8s"


class PlaneWriter:
    """Writes ids below ``256 ** n_planes`` to an open file. Call ``finish`` to finalize it."""

    def __init__(self, file: BinaryIO, block_ids: int, n_planes: int, level: int = 1):
        self._file = file
        self._block_ids = block_ids
        self._planes = n_planes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, "<u4")
        self._sizes = []
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        """Append ids, writing full blocks and buffering the remainder."""
        if len(ids) and int(ids.max()) >= 256**self._planes:
            raise ValueError(f"an id does not fit into {self._planes} bytes")
        self.n_ids += len(ids)
        buffer = np.concatenate([self._waiting, ids.astype("<u4", copy=False)])
        aligned_length = len(buffer) - len(buffer) % self._block_ids
        for block in buffer[:aligned_length].reshape(-1, self._block_ids):
            self._write_chunk(block)
        self._waiting = buffer[aligned_length:]

    def finish(self) -> None:
        """Flush buffered ids, then write the chunk index and the trailer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._file.write(np.array(self._sizes, "<u4").tobytes())
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, self.n_ids, self._block_ids, self._planes, _MAGIC
            )
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in block.view(np.uint8).reshape(-1, 4).T[: self._planes]:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._file.write(frame)
            self._sizes.append(len(frame))


class PlaneReader:
    """Reads ranges of ids from an open file. Sequential reads decode each chunk only once."""

    def __init__(self, file: BinaryIO):
        trailer_bytes = struct.calcsize(_TRAILER_FORMAT)
        file.seek(-trailer_bytes, 2)
        self.n_ids, self._block_ids, self._planes, magic = struct.unpack(
            _TRAILER_FORMAT, file.read()
        )
        if magic != _MAGIC:
            raise ValueError("not a complete file of token ids")
        index_bytes = 4 * self._planes * -(-self.n_ids // self._block_ids)
        file.seek(-trailer_bytes - index_bytes, 2)
        self._offsets = lengths_to_offsets(
            np.frombuffer(file.read(index_bytes), "<u4")
        ).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._number, self._block = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from offset ``start`` as unsigned 32-bit integers."""
        if start < 0 or start + count > self.n_ids:
            raise IndexError(f"the file holds {self.n_ids} ids")
        ids, n_read = np.empty(count, "<u4"), 0
        while n_read < count:
            chunk_index, offset = divmod(start + n_read, self._block_ids)
            chunk_slice = self._chunk(chunk_index)[offset : offset + count - n_read]
            ids[n_read : n_read + len(chunk_slice)] = chunk_slice
            n_read += len(chunk_slice)
        return ids

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._number:
            offsets = self._offsets[
                chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
            ]
            self._file.seek(offsets[0])
            block = 0
            for plane_index, size in enumerate(np.diff(offsets).tolist()):
                plane = self._decompressor.decompress(self._file.read(size))
                block |= np.frombuffer(plane, np.uint8).astype("<u4") << 8 * plane_index
            self._number, self._block = chunk_index, block
        return self._block
