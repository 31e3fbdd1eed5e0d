"""Results for frequent strings, kept within a task."""

from __future__ import annotations

ENTRIES = 300_000
LONGEST = 40


class Memo(dict):
    """String -> result of ``find``. Keeps the first ``entries`` short strings and computes the
    rest each time, so memory stays bounded whatever the corpus holds."""

    def __init__(self, find, entries: int = ENTRIES):
        self.find = find
        self.entries = entries

    def __missing__(self, piece):
        return self.keep(piece, self.find(piece))

    def keep(self, piece, found):
        """``found``, stored for the piece if there is room."""
        if len(self) < self.entries and len(piece) <= LONGEST:
            self[piece] = found
        return found
