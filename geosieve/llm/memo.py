"""A dictionary of bounded size for results that recur, such as the tokens of a word."""

from __future__ import annotations


class Memo(dict):
    """Forgets the younger half of its entries when full; frequent keys are mostly among the older."""

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.limit = limit

    def __setitem__(self, key: object, value: object) -> None:
        if len(self) >= self.limit:
            for young in list(self)[self.limit // 2 :]:
                del self[young]
        super().__setitem__(key, value)
