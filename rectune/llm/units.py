"""Texts as runs that a byte-level BPE tokenizer treats one by one, so that each is worked out once."""

from __future__ import annotations

from collections.abc import Callable

import regex

#: How byte-level BPE vocabularies of this family cut a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in such a vocabulary: itself if printable, else the next from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return {b: chr(b if b in shown else next(other)) for b in range(256)}


class Irregular(Exception):
    """A text whose white space doesn't allow to cut it this way."""


class UnitCache(dict):
    """Results of a function for runs of text that start with a single space or line end.

    Such tokenizers never join what stands on both sides of a single space or line end between two other
    characters, but that separator with what follows. So a text's result is that of its units, one after
    another. Texts with other white space raise ``Irregular``. Starts afresh when it grows large.
    """

    def __init__(self, result: Callable[[str], bytes], most: int = 1_000_000):
        self.result, self.most = result, most

    def __missing__(self, unit: str) -> bytes:
        core = unit.removeprefix("\n")
        if not core or core[0].isspace() or core[-1].isspace():
            raise Irregular
        if len(self) >= self.most:
            self.clear()
        value = self.result(unit if unit[0] == "\n" else " " + unit)
        if len(unit) < 100:
            self[unit] = value
        return value

    def joined(self, text: str) -> bytes:
        """The results of all units of a text, joined."""
        first, *units = text.replace("\n", " \n").split(" ")
        if first and first[-1].isspace():
            raise Irregular
        return (self.result(first) if first else b"") + b"".join(map(self.__getitem__, units))
