"""Token ids of whole texts from a `tokenizers` file, remembered per word.

The tokenizer splits at white space before it looks up its vocabulary, so the
ids of a text are the ids of its white-space separated chunks in order. Corpora
repeat their words, so each Python worker keeps the ids of chunks it has seen
and calls the library for new ones only.
"""

from __future__ import annotations

import os
import unicodedata
from struct import pack

from panelcast.llm.memo import Memo

TRAILING = frozenset(b".,;:!?|)")
LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")
LATIN_END = "\u0250"


def byte_symbols() -> list[str]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in ascending order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


SYMBOLS = dict(enumerate(byte_symbols()))


class ChunkIds(Memo):
    """Maps an ASCII-lower-cased chunk of UTF-8 text to its ids as little-endian unsigned 32-bit bytes.

    Needs a tokenizer that lower-cases, splits at white space, parts letters
    from punctuation and writes words as bytes. Letters followed by one
    punctuation mark are put together from the two parts. Normalizing and
    splitting leave a lower-case Latin word as it is, so such a word goes
    straight to the library's model.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def _ids(self, text: str) -> list[int]:
        if (text.isalpha() and max(text) < LATIN_END and text == text.lower()
                and unicodedata.is_normalized("NFC", text)):
            symbols = text if text.isascii() else text.encode().decode("latin-1").translate(SYMBOLS)
            return [token.id for token in self.model.tokenize(symbols)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, chunk: bytes) -> bytes:
        if len(chunk) > 1 and chunk[-1] in TRAILING and chunk[-2] in LETTERS:
            ids = self[chunk[:-1]] + self[chunk[-1:]]
        else:
            found = self._ids(chunk.decode("utf-8", "replace"))
            ids = pack(f"<{len(found)}I", *found)
        self.keep(chunk, ids)
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


_LOADED: dict[str, ChunkIds] = {}


def chunk_ids(path: str) -> ChunkIds:
    """The worker's cache for the tokenizer file ``path``."""
    if path not in _LOADED:
        _LOADED[path] = ChunkIds(path)
    return _LOADED[path]
