"""A bounded memory of results per piece of text, kept by each Python worker."""

from __future__ import annotations

MAX_CHARS = 1 << 23
LONGEST = 64


class Memo(dict):
    """Results by chunk of text.

    Chunks over ``LONGEST`` characters rarely come again and aren't kept; when the kept
    ones have ``MAX_CHARS`` characters in all, everything is forgotten. So the memory in
    use stays bounded in texts without spaces, too.
    """

    chars = 0

    def keep(self, chunk: str | bytes, result) -> None:
        if len(chunk) <= LONGEST:
            self.chars += len(chunk)
            if self.chars > MAX_CHARS:
                self.clear()
                self.chars = len(chunk)
            self[chunk] = result
