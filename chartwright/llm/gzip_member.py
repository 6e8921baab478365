"""Bounded-memory random access to a gzip member of any size, after one validation pass."""

import zlib
from bisect import bisect_right
from collections.abc import Callable
from operator import itemgetter

_GZIP = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 8 << 10
_FIRST_SPACING = 4 << 20
_MAX_RESUME_POINTS = 1024


class GzipMember:
    """The gzip member at offset ``start`` in a file accessed through ``read(offset, size)``.

    ``size`` is the number of bytes successfully decompressed, up to file offset ``end``. ``problem``
    is set if the member is corrupt or truncated. Small members are held in memory. For large ones,
    decompressor state is checkpointed at regular intervals and reads resume from the nearest
    preceding checkpoint.
    """

    def __init__(self, read: Callable[[int, int], bytes], start: int):
        self.size, self.end, self.problem = 0, start, None
        self._read = read
        self._start = start
        self._content = bytearray()
        self._points = []
        try:
            self._inflate()
        except zlib.error:
            self.problem = "corrupt_member"

    def read_at(self, size: int, offset: int) -> bytes:
        """Read up to ``size`` decompressed bytes starting at ``offset``."""
        end = min(offset + size, self.size)
        if end <= len(self._content):
            return bytes(self._content[offset:end])
        checkpoints = [(0, self._start, zlib.decompressobj(_GZIP)), *self._points]
        position, file_offset, saved_state = checkpoints[
            bisect_right(checkpoints, offset, key=itemgetter(0)) - 1
        ]
        decompressor, parts = saved_state.copy(), []
        while position < end:
            data = decompressor.decompress(self._read(file_offset, _CHUNK_BYTES))
            parts.append(data[max(0, offset - position) : end - position])
            position = position + len(data)
            file_offset = file_offset + _CHUNK_BYTES
        return b"".join(parts)

    def _inflate(self) -> None:
        decompressor = zlib.decompressobj(_GZIP)
        checkpoint_interval = _FIRST_SPACING
        while not decompressor.eof:
            if self.size >= (len(self._points) + 1) * checkpoint_interval:
                self._points.append((self.size, self.end, decompressor.copy()))
                if len(self._points) == _MAX_RESUME_POINTS:
                    self._points, checkpoint_interval = (
                        self._points[1::2],
                        2 * checkpoint_interval,
                    )
            chunk = self._read(self.end, _CHUNK_BYTES)
            if not chunk:
                self.problem = "truncated_member"
                return
            data = decompressor.decompress(chunk)
            if not self._points:
                self._content += data
            self.size, self.end = self.size + len(data), self.end + len(chunk)
        self.end -= len(decompressor.unused_data)
