"""A workbook's shared string table, which cells reference by index. Runs on executors.

Spreadsheet applications store every distinct string in this table, so a free-text column makes it as long as
the sheet. Loading it as Python objects would use many times the file size in memory.
"""

from __future__ import annotations

import marshal
import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched, islice

PLAIN_STRINGS = 2**14
STRINGS_PER_PAGE = 128
OPEN_PAGES = 256


class SharedStrings:
    """An indexed string table whose memory footprint is close to its compressed size on disk.

    Strings are indexed in order of first use, so the earliest ones, which include headers and common categories,
    stay uncompressed. The rest are stored in compressed pages, with an LRU cache of decompressed pages.
    """

    def __init__(self, strings: Iterable[str]):
        strings = iter(strings)
        self._plain = list(islice(strings, PLAIN_STRINGS))
        pages = [
            zlib.compress(marshal.dumps(page), 1)
            for page in batched(strings, STRINGS_PER_PAGE)
        ]
        self._page = lru_cache(OPEN_PAGES)(
            lambda page_no: marshal.loads(zlib.decompress(pages[page_no]))
        )

    def __getitem__(self, position: int) -> str:
        """Return the string at ``position``. Raise IndexError if the position is negative or out of range."""
        if position < 0:
            raise IndexError("negative position")
        if position < len(self._plain):
            return self._plain[position]
        page_no, offset = divmod(position - len(self._plain), STRINGS_PER_PAGE)
        return self._page(page_no)[offset]
