"""The best candidates of many queries, while a task looks through its part of the data."""

from __future__ import annotations

import numpy as np


class Best:
    """The best ``k`` different candidates of each of ``n`` queries so far; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.floor = np.full(n, -np.inf)  # the k-th score, once there are k
        self.queries, self.candidates, self.scores = (np.array([], np.int64) for _ in range(3))

    def add(self, queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray) -> None:
        """Add scored candidates; one that comes up again counts once, with its best score."""
        asked = np.zeros(len(self.floor), bool)
        asked[queries] = True
        old = asked[self.queries]
        query, candidate = np.r_[self.queries[old], queries], np.r_[self.candidates[old], candidates]
        score = np.r_[self.scores[old], scores]
        order = np.lexsort((-score, candidate, query))
        query, candidate, score = query[order], candidate[order], score[order]
        first = np.r_[True, (np.diff(query) != 0) | (np.diff(candidate) != 0)][: len(query)]
        query, candidate, score = query[first], candidate[first], score[first]
        order = np.lexsort((candidate, -score, query))
        query, candidate, score = query[order], candidate[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.floor[query[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.queries = np.r_[self.queries[~old], query[keep]]
        self.candidates, self.scores = np.r_[self.candidates[~old], candidate[keep]], np.r_[self.scores[~old], score[keep]]
