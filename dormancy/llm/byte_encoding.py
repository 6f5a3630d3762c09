"""Byte-level token ids of any text, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from functools import cache

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that ``tiktoken`` can't split: its pattern runs out of stack.
_LONG_SPACE = 100_000
_TOO_LONG = re.compile(rf"\s{{{_LONG_SPACE}}}")


def _byte_of_character() -> dict[str, int]:
    """The vocabulary writes printable bytes as themselves, and the others, in
    order, as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoding:
    """Encodes texts without adding special tokens.

    Names of special tokens in a text are plain text, unless ``read_special``.
    ``tiktoken`` gives the same ids as ``tokenizers`` several times as fast, and
    is used for all texts that it can take.
    """

    def __init__(self, path: str, read_special: bool = False):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        byte = _byte_of_character()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self._path, self._read_special = path, read_special
        #: The bytes of each token id.
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        read = special if read_special else {}
        self._fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=read)
        self._whole = None

    def encode(self, text: str) -> list[int]:
        if len(text) >= _LONG_SPACE and _TOO_LONG.search(text):
            return self.encode_slowly(text)
        return self._fast.encode(text, allowed_special="all")

    def encode_slowly(self, text: str) -> list[int]:
        """The same ids, by the ``tokenizers`` library."""
        if self._whole is None:
            from tokenizers import Tokenizer

            self._whole = Tokenizer.from_file(self._path)
            self._whole.encode_special_tokens = not self._read_special
        return self._whole.encode(text, add_special_tokens=False).ids


@cache
def load_byte_encoding(path: str, read_special: bool = False) -> ByteEncoding:
    """The encoding of a vocabulary file, once for each process."""
    return ByteEncoding(path, read_special)
