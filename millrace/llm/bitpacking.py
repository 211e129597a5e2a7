"""A bit-packed file format that stores token ids at the minimum width for their vocabulary.

All integers are little-endian. A file contains these sections, in order:

============= ================================================================================
blocks        token ids of all documents as one bit stream, least significant bit first, split
              into blocks with a fixed number of ids; the last block may be shorter
block offsets int64: the byte offset of each block, then the end offset of the last block
starts        int64: the token offset of each document, then the total token count
document ids  one int64 per document, then one validity byte per document (0 for a null id)
footer        document and block counts (int64), ids per block and bit width (int32), magic bytes
============= ================================================================================

Reading needs NumPy but no Spark session, so a training loop can use :class:`PackedFile` directly.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16

_FOOTER = "<qqii8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
# A group of eight ids is byte-aligned at any bit width.
_GROUP_SIZE = 8


def required_bit_width(max_id: int) -> int:
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` into ``width`` bits each (1 to 32), zero-padded to a byte boundary."""
    if not 1 <= width <= 32 or len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"the ids can't be stored in {width} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), width), np.uint8)
    for i in range(_GROUP_SIZE):
        byte_offset, shift = divmod(i * width, 8)
        shifted = groups[:, i].astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> (8 * byte)).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(packed: bytes, width: int, count: int) -> np.ndarray:
    """Decode the first ``count`` ids from the output of :func:`pack`."""
    num_groups = -(-count // _GROUP_SIZE)
    padded = packed.ljust((num_groups + 1) * width + 8, b"\0")
    ids = np.empty((num_groups, _GROUP_SIZE), "<u4")
    for i in range(_GROUP_SIZE):
        byte_offset, shift = divmod(i * width, 8)
        words = np.ndarray(
            num_groups, "<u8", padded, offset=byte_offset, strides=(width,)
        )
        ids[:, i] = (words >> shift) & ((1 << width) - 1)
    return ids.ravel()[:count]


class PackedWriter:
    """Streaming document writer that buffers only the index and one partial block."""

    def __init__(self, stream: BinaryIO, width: int, block_ids: int = BLOCK_IDS):
        if block_ids < 1 or block_ids % _GROUP_SIZE:
            raise ValueError(f"a block must hold a multiple of {_GROUP_SIZE} ids")
        self.documents = self.tokens = 0
        self._stream = stream
        self._width = width
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._doc_ids: list[pa.Array] = []
        self._lengths = [np.zeros(1, np.int64)]

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids``."""
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.documents += len(lengths)
        self.tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        starts = np.concatenate(self._lengths).cumsum()
        for section in (self._block_offsets, starts, doc_ids.fill_null(0).to_numpy()):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        self._stream.write(doc_ids.is_valid().to_numpy().tobytes())
        counts = self.documents, len(self._block_offsets) - 1
        self._stream.write(
            struct.pack(_FOOTER, *counts, self._block_ids, self._width, MAGIC)
        )

    def _write_block(self) -> None:
        block = pack(self._pending[: self._block_ids], self._width)
        self._pending = self._pending[self._block_ids :]
        self._stream.write(block)
        self._block_offsets.append(self._block_offsets[-1] + len(block))


class PackedFile:
    """Random-access reader for a complete packed file, backed by a seekable binary stream.

    Attributes:
        width: the number of bits per token id.
        doc_ids: the document ids, in file order.
        starts: the token offset of each document, followed by the total token count.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(0, 2)
        footer_pos = stream.tell() - _FOOTER_BYTES
        if footer_pos < 0 or not (
            footer := self._bytes(footer_pos, _FOOTER_BYTES)
        ).endswith(MAGIC):
            raise ValueError("not a complete file of packed token ids")
        num_docs, num_blocks, self._block_ids, self.width, _ = struct.unpack(
            _FOOTER, footer
        )
        num_values = num_blocks + 2 * num_docs + 2
        index = self._bytes(
            footer_pos - 8 * num_values - num_docs, 8 * num_values + num_docs
        )
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index, "<i8", num_values),
            [num_blocks + 1, num_blocks + num_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index[8 * num_values :], bool)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids {start}:{stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        start_byte, end_byte = self._block_offsets[[start_block, stop_block]].tolist()
        base_offset = start_block * self._block_ids
        ids = unpack(
            self._bytes(start_byte, end_byte - start_byte),
            self.width,
            stop - base_offset,
        )
        return ids[start - base_offset :]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based ``index``."""
        return self.read(self.starts[index], self.starts[index + 1])

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
