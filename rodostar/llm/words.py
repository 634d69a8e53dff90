"""Word helpers shared by the text operators: ASCII white space, and a bounded memo per worker."""

from __future__ import annotations

from collections.abc import Callable

# Words are separated by space and the control characters from tab to carriage
# return.  bytes.split() and bytes.isspace() use exactly this set.
SPACES = r"[\x20\x09-\x0D]+"

MEMO_ENTRIES = 300_000

_HELD: dict = {}


def held(key, make: Callable):
    """What a worker keeps from one task to the next: the last thing made, so memos of several operators don't add up."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def release_held() -> None:
    """Free what operators before this one left in the worker, for those that keep nothing themselves."""
    _HELD.clear()


class Memo(dict):
    """Results of ``compute`` by argument, at most ``entries`` of them.

    Whenever the newer half is full, it takes the place of the older one.  What is
    asked for again moves to the newer half, so frequent arguments always stay.
    """

    def __init__(self, compute: Callable, entries: int = MEMO_ENTRIES):
        super().__init__()
        self._compute = compute
        self._half = max(1, entries // 2)
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older[key] if key in self._older else self._compute(key)
        if len(self) >= self._half:
            self._older.clear()
            self._older.update(self)
            self.clear()
        self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    stand_ins = iter(range(256, 512))
    return [chr(b if b in printable else next(stand_ins)) for b in range(256)]


def portions(batches, rows: int = 500):
    """Arrow batches in slices of at most so many rows, so that Python never holds what it derives from a whole batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def values(column):
    """Values of an Arrow column one at a time, so a batch of long texts is not held twice."""
    return (value.as_py() for value in column)
