"""Encode whole texts with a ``tokenizers`` file, encoding each distinct stretch of text once.

Word-based vocabularies never join characters across a single blank or line
break between visible characters, nor across the end of a word at a comma or full
stop. Texts are cut there, so a long text is never encoded in one piece, and a
stretch that occurs again takes its ids from memory. The joined ids equal those
of the whole text, as long as no added token holds a blank, comma or full stop.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

BOUNDARY = re.compile(r"(?<=\S)(?= \S)")
CLOSE_SPACES = re.compile(r"\s\s")
STOP_AFTER_NO_WORD = re.compile(r"[.,](?<![^\W_].)")


def stretches(text: str) -> list[str]:
    """The text cut at its safe places; an unusually spaced or punctuated one only before single blanks."""
    if CLOSE_SPACES.search(text) or STOP_AFTER_NO_WORD.search(text) or text[-1:].isspace() or "\0" in text:
        return BOUNDARY.split(text)
    return text.replace(" ", "\0 ").replace(",", "\0,").replace(".", "\0.").replace("\n", "\0\n\0").split("\0")


class Encoder(dict):
    """The ids of stretches met so far, and with them of whole texts, without added begin or end tokens.

    Stretches stay in memory until they take about ``remembered`` bytes.
    """

    def __init__(self, path: str, remembered: int = 200_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered, self.used = remembered, 0

    def __missing__(self, stretch: str) -> bytes:
        ids = self.tokenizer.encode(stretch, add_special_tokens=False).ids
        packed = pack(f"<{len(ids)}I", *ids)
        self.used += 2 * len(stretch) + len(packed) + 180  # the last for the entry and its two objects
        if self.used > self.remembered:
            self.clear()
            self.used = 0
        self[stretch] = packed
        return packed

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        for text in texts:
            yield b"".join(map(self.__getitem__, stretches(text or "")))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process, so that a task finds what earlier ones have met."""
    return Encoder(path)
