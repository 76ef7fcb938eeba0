"""Count the pieces of whole texts under a unigram vocabulary without building the segmentation."""

from __future__ import annotations

import math
from collections import deque
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.memo import Memo

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without control, byte and unknown pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


class PieceCounter(Memo):
    """Maps a word to the number of pieces in its best segmentation.

    A segmentation is scored by the sum of its pieces' scores. A character
    without a piece of its own scores ten below the lowest piece and counts one
    piece for each of its UTF-8 bytes. Of equally good segmentations up to a
    position, the one whose last piece starts first wins, as in the tokenizer.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.longest = max((len(piece) for piece, _ in vocabulary), default=1)
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.breaks_lines = any("\n" in piece for piece, _ in vocabulary)

    def count(self, word: str) -> int:
        """Pieces of a word, holding only as many positions as the longest piece spans."""
        best, pieces = deque([0.0], self.longest), deque([0], self.longest)
        matches = chain(self.matches.iter(word), [(len(word), None)])
        at, match = next(matches)
        for end, char in enumerate(word):
            top, number, ending = -math.inf, 0, []
            while at == end:
                ending.append(match)
                at, match = next(matches)
            ending.sort(reverse=True)
            for length, score in ending:
                total = best[-length] + score
                if total > top:
                    top, number = total, pieces[-length] + 1
            if not ending or ending[-1][0] > 1:
                total = best[-1] + self.unknown
                if total > top:
                    top, number = total, pieces[-1] + len(char.encode("utf-8", "replace"))
            best.append(top)
            pieces.append(number)
        return pieces[-1]

    def __missing__(self, word: str) -> int:
        if "\n" in word and not self.breaks_lines:
            # No piece holds a line feed, so the best segmentation is made of those of the lines.
            lines = word.split("\n")
            number = len(lines) - 1 + sum(self[line] for line in lines if line)
        else:
            number = self.count(word)
        self.keep(word, number)
        return number

    def count_text(self, text: str) -> int:
        """Pieces of a text whose words are marked at their start, the first one included."""
        if not text:
            return 0
        words = text.replace(WORD_START, " ").split(" ")
        if not words[0]:
            del words[0]
        return sum([self[WORD_START + word] for word in words])


_LOADED: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    """The worker's counter for the model file ``path``."""
    if path not in _LOADED:
        _LOADED[path] = PieceCounter(read_vocabulary(path))
    return _LOADED[path]


def count_tokens(df: DataFrame, model_path: str, text_column: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of pieces of each text under the unigram vocabulary in ``model_path``.

    The vocabulary is matched with an Aho-Corasick automaton; dynamic programming
    carries the best score and its piece count from one character to the next.
    White space separates words, so each distinct word is worked out once per
    Python worker. Null and empty texts have no tokens; all rows, repeated ones
    too, and columns stay; an empty table gives no rows; and a column already named ``output`` is replaced.
    """

    @F.pandas_udf("long")
    def pieces(texts: pd.Series) -> pd.Series:
        counter = piece_counter(model_path)
        return pd.Series([counter.count_text(text or "") for text in texts], dtype="int64")

    return df.withColumn(output, pieces(F.col(text_column)))
