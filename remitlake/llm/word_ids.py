"""Token ids of words, each distinct word encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class WordIds:
    """Remembers the ids of up to ``most`` words from batch to batch, then starts anew.

    encode takes a list of words and gives all their ids in one array, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) + len(distinct) > self.most:
            self._forget()
        if new := [word for word in distinct if word not in self.places]:
            ids, lengths = self.encode(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ends = np.concatenate([self.ends, np.cumsum(lengths) + self.ends[-1]])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        places = places[coded.indices.to_numpy(zero_copy_only=False)]
        starts, lengths = self.ends[places], self.ends[places + 1] - self.ends[places]
        before = np.cumsum(lengths) - lengths
        return self.ids[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)], lengths
