"""Byte-level BPE encoding by prefix dynamic programming, and decoding, from a ranks file.

For every prefix of a byte string exactly one token can be the last one of that
prefix's encoding. The encoder stores these last tokens, so the encoding of any
prefix is read off by walking back from its end, appended bytes only add
entries, and an edit only recomputes the entries behind it.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.memo import Memo

#: How texts are split before encoding; the split is part of the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_PAIRS = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder(Memo):
    """Maps a stretch of text that begins and ends where pieces do to the ids of its tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self._edges: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], math.inf), i) for i in range(len(parts) - 1))
            if rank == math.inf:
                raise ValueError(f"token {token!r} can't be merged from two others")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one edge of ``token`` while it is merged, each with the rank of the merge that ends it."""
        key = (token, right)
        if key not in self._edges:
            if len(token) == 1:
                steps = [(token, math.inf)]
            else:
                inner = self._edge(self._halves(token)[right], right)
                steps = [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, math.inf)]
            self._edges[key] = steps
        return self._edges[key]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of two adjacent tokens gives back these two tokens."""
        key = (left, right)
        if key not in self._fits:
            if len(self._fits) >= MAX_PAIRS:
                self._fits.clear()
            self._fits[key] = self._stay_apart(self._edge(left, True), self._edge(right, False))
        return self._fits[key]

    def _stay_apart(self, left: list[tuple[bytes, float]], right: list[tuple[bytes, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.ranks.get(a + b, math.inf)
            # Of merges with equal ranks the leftmost comes first.
            if across < a_ends and across <= b_ends and across < math.inf:
                return False
            if a_ends == b_ends == math.inf:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Append to ``last`` the length of the last token of each further prefix of ``data``.

        ``last`` holds one length for each prefix done so far, so bytes can be
        appended later, and after an edit the entries before it can be kept.
        """
        ranks, known, fits = self.ranks, self._fits, self.fits
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in ranks:
                    if not start:
                        break
                    pair = (data[start - last[start - 1]:start], token)
                    if known[pair] if pair in known else fits(*pair):
                        break
            else:
                raise ValueError(f"no token ends at byte {end} of {data[:40]!r}")
            last.append(end - start)
        return last

    def tokenize(self, data: bytes) -> tuple[int, ...]:
        last, end, ids = self.extend(data, []), len(data), []
        while end:
            start = end - last[end - 1]
            ids.append(self.ranks[data[start:end]])
            end = start
        return tuple(reversed(ids))

    def piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        return (self.ranks[data],) if data in self.ranks else self.tokenize(data)

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        pieces = PIECES.findall(chunk)
        ids = self.piece(chunk) if len(pieces) == 1 else tuple(i for piece in pieces for i in self[piece])
        self.keep(chunk, ids)
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text. A lone space always begins a piece, so such texts are looked up word by word."""
        if SPACE_RUN.search(text):
            chunks = PIECES.findall(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *(" " + word for word in rest)]
        return list(chain.from_iterable(map(self.__getitem__, chunks)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


PIECES = regex.compile(SPLIT_PATTERN)
SPACE_RUN = re.compile(r"\s\s")
_LOADED: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for the ranks file ``path``."""
    if path not in _LOADED:
        _LOADED[path] = Encoder(read_ranks(path))
    return _LOADED[path]


def encode_texts(df: DataFrame, ranks_path: str, text_column: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; a null text has the ids of an empty one, none.

    Every row stays, repeated ones too; an empty table gives no rows.
    """

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks_path).encode
        return pd.Series([encode(text or "") for text in texts], dtype=object)

    return df.withColumn(output, ids(F.col(text_column)))


def decode_ids(df: DataFrame, ranks_path: str, ids_column: str = "token_ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for; null ids give none, an id outside the vocabulary fails."""

    @F.pandas_udf("binary")
    def decoded(column: pd.Series) -> pd.Series:
        decode = encoder(ranks_path).decode
        return pd.Series([b"" if ids is None else decode(ids) for ids in column], dtype=object)

    return df.withColumn(output, decoded(F.col(ids_column)))


def round_trip_digests(df: DataFrame, ranks_path: str, text_column: str = "text", output: str = "tokens") -> DataFrame:
    """Add token count and digests of each text's ids and of the bytes decoded from them.

    ``output`` is a struct of n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256. Encoding and decoding share one pass, so ids don't
    travel between Python and the JVM. Null texts count as empty; every row stays,
    repeated ones too, and an empty table gives no rows.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = encoder(ranks_path), []
        for text in texts:
            ids = bpe.encode(text or "")
            rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.withColumn(output, digests(F.col(text_column)))
