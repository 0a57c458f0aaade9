"""A bounded cache for values that tasks derive from words."""

from __future__ import annotations

_UNKNOWN = object()


class Remembered(dict):
    """Maps a key to ``function(key)`` and remembers up to ``limit`` of them.

    Words come again and again, so most look-ups cost no call. When half the places are
    taken, the entries become the older half, and what was the older half is forgotten, save
    what was asked for since. So frequent keys stay and rare ones go.
    """

    def __init__(self, function, limit: int = 250_000):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key, _UNKNOWN)
        self[key] = value = self.function(key) if value is _UNKNOWN else value
        return value
