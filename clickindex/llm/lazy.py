"""Values that each process makes for itself."""

from __future__ import annotations

from collections.abc import Callable


class Lazy:
    """A value made when it is first asked for; only the recipe travels to tasks."""

    def __init__(self, make: Callable):
        self.make = make
        self.value = None

    def __call__(self):
        if self.value is None:
            self.value = self.make()
        return self.value

    def __reduce__(self):
        return Lazy, (self.make,)
