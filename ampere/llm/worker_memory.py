"""Memory that a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable

LONGEST_KEY = 48  # characters
_held: dict = {}


def held(name: tuple, make: Callable):
    """The object of that name, made on first use. A worker holds one at a time, so an operator's memory ends with the next."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def release() -> None:
    """Drop what the worker holds: for steps that need none of it and follow ones that do."""
    _held.clear()


class Remembered(dict):
    """Values that ``find`` gives for keys, each found on first use; about the last ``most`` in use are kept.

    Keys fill one half of that number. When it is full it becomes the older half, from which keys that are
    used again are taken back, and what is left there is dropped when the next half is full. So frequent keys stay, and
    rare ones don't push them out. Keys above ``LONGEST_KEY`` seldom come back and are not kept.
    """

    def __init__(self, find: Callable, most: int):
        super().__init__()
        self.find, self.half, self.older = find, most // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
