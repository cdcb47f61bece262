"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
still decompress the whole file.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from quarterbook.llm.arrays import lengths_to_offsets

# Constants and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class DamagedFile(Exception):
    """Raised when a seek table or frame is corrupt."""


def pack_frames(payloads: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Yield one compressed frame per payload, followed by the seek table."""
    compressor = zstandard.ZstdCompressor(level=level)
    seek_table = bytearray()
    for payload in payloads:
        frame = compressor.compress(payload)
        seek_table += struct.pack(_ENTRY, len(frame), len(payload), _checksum(payload))
        yield frame
    n_frames = len(seek_table) // struct.calcsize(_ENTRY)
    seek_table += struct.pack(_FOOTER, n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    yield struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table


class FrameReader:
    """Random-access reader that loads the seek table once and reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_TABLE_HEADER, _ENTRY, _FOOTER)
        )
        if file.size() < header_size + footer_size:
            raise DamagedFile("the file is too short to hold a seek table")
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, file.size() - footer_size)
        )
        start = file.size() - footer_size - n_frames * entry_size
        if magic != _SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS or start < header_size:
            raise DamagedFile("the file does not end in a seek table with checksums")
        seek_table = np.frombuffer(
            file.read_at(n_frames * entry_size, start), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(seek_table[:, 0])
        self._expected = seek_table[:, 1:]
        if self._offsets[-1] != start - header_size:
            raise DamagedFile("the seek table does not add up to the size of the file")
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_idx: int) -> bytes:
        start, end = self._offsets[frame_idx : frame_idx + 2].tolist()
        try:
            payload = self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {frame_idx} cannot be decompressed") from error
        if [len(payload), _checksum(payload)] != self._expected[frame_idx].tolist():
            raise DamagedFile(f"frame {frame_idx} fails its checksum")
        return payload


def _checksum(payload: bytes) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF
