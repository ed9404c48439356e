"""All ways to cut words into vocabulary pieces, weighted by the pieces' probabilities."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def uniform(seeds: np.ndarray, stream: int) -> np.ndarray:
    """A number in [0, 1) for each 64-bit seed, another one for each stream."""
    with np.errstate(over="ignore"):
        x = seeds + np.uint64(stream + 1) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53


class Lattice:
    """The segmentations of some words. A node is a beginning of a word; its steps are the pieces it may end with.

    Nodes are numbered by length, so that all words advance together.
    """

    def __init__(self, first: np.ndarray, last: np.ndarray, marginals: np.ndarray, steps: tuple[np.ndarray, ...]):
        self.last, self.log_marginals = last, marginals[last]
        self._first, self._marginals, (self._start, self._symbol, self._log) = first, marginals, steps

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One segmentation per entry of ``words`` (numbers of words), drawn backwards by its probability.

        Returns (entry, symbol), in the order of the entries and of their pieces.
        """
        end = np.repeat(np.arange(len(self._first) - 1), np.diff(self._first))
        sums = np.exp(self._marginals[self._start] + self._log - self._marginals[end])
        # Summed within each node, so that a word's draws don't depend on the other words.
        steps = np.diff(self._first)
        for k in range(1, steps.max(initial=0)):
            at = self._first[:-1][steps > k] + k
            sums[at] += sums[at - 1]
        node, entry = self.last[words], np.arange(len(words))
        entries, symbols = [entry[:0]], [self._symbol[:0]]
        while len(node):
            low, high = self._first[node], self._first[node + 1]
            drawn = uniform(seeds[entry], len(symbols)) * sums[high - 1]
            step = high - 1  # the longest piece, mostly the likeliest
            above = np.flatnonzero((sums[step - 1] > drawn) & (step > low))
            while len(above):
                step[above] -= 1
                above = above[(sums[step[above] - 1] > drawn[above]) & (step[above] > low[above])]
            entries.append(entry)
            symbols.append(self._symbol[step])
            node = self._start[step]
            inside = self._first[node] < self._first[node + 1]  # a word's start has no steps
            node, entry = node[inside], entry[inside]
        entry, symbol = np.concatenate(entries[::-1]), np.concatenate(symbols[::-1])
        order = entry.argsort(kind="stable")
        return entry[order], symbol[order]


class PieceLattice:
    """Builds lattices over a vocabulary.

    ``pieces`` maps text to (id, log probability). A character that is no piece
    itself is spelled by its UTF-8 bytes, whose ids follow ``first_byte_id``.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], first_byte_id: int, byte_log_prob: float):
        self.first_byte, self.byte_log_prob = first_byte_id, byte_log_prob
        # A tree of the pieces read from their ends; a branch is a state and a character.
        branches: dict[int, int] = {}
        found = []
        for piece, (number, log) in pieces.items():
            state = 0
            for c in reversed(piece):
                state = branches.setdefault(state << 21 | ord(c), len(branches) + 1)
            found.append((state, number, log))
        keys, states = np.array([*branches], dtype=np.int64), np.array([*branches.values()], dtype=np.int64)
        order = keys.argsort()
        self.keys, self.states = keys[order], states[order]
        self.ids, self.logs = np.full(len(keys) + 1, -1), np.zeros(len(keys) + 1)
        ends, numbers, logs = zip(*found)
        self.ids[list(ends)], self.logs[list(ends)] = numbers, logs

    def _follow(self, state: np.ndarray, char: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state << 21 | char
        at = np.minimum(self.keys.searchsorted(key), len(self.keys) - 1)
        known = self.keys[at] == key
        return known, self.states[at[known]]

    def _steps(self, before: np.ndarray, char: np.ndarray, n_words: int) -> tuple[np.ndarray, ...]:
        """(end, start, symbol, log) of every piece that fits, by end."""
        end = at = np.arange(n_words, len(before))
        state, found = np.zeros(len(end), np.int64), []
        while len(end):
            known, state = self._follow(state, char[at])
            end, at = end[known], before[at[known]]
            hit = self.ids[state] >= 0
            found.append((end[hit], at[hit], self.ids[state[hit]], self.logs[state[hit]]))
            inside = at >= n_words
            end, at, state = end[inside], at[inside], state[inside]
            if len(found) == 1:
                alone = np.ones(len(before), bool)
                alone[:n_words] = alone[found[0][0]] = False
                odd = np.flatnonzero(alone)
                size = 1 + (char[odd] > 0x7F) + (char[odd] > 0x7FF) + (char[odd] > 0xFFFF)
                found.append((odd, before[odd], -1 - char[odd], size * self.byte_log_prob))
        ends, *others = (np.concatenate(x) for x in zip(*found))
        order = ends.argsort(kind="stable")
        return ends[order], *(x[order] for x in others)

    def of(self, words: list[str]) -> Lattice:
        """The lattice of the words, none of them empty, with their log marginals by forward recursion."""
        n = len(words)
        sizes = np.fromiter(map(len, words), np.int64, n)
        rank = np.empty(n, np.int64)
        rank[(-sizes).argsort(kind="stable")] = np.arange(n)  # the longest first
        # Level k holds the beginnings of k characters, one for each word that long, by rank.
        level = np.concatenate([[0, n], n + np.bincount(sizes, minlength=1)[::-1].cumsum()[::-1][1:].cumsum()]).astype(np.int64)
        owner = np.repeat(rank, sizes)
        place = np.arange(len(owner)) - np.repeat(sizes.cumsum() - sizes, sizes)
        node = level[place + 1] + owner
        before, char = np.zeros(level[-1], np.int64), np.zeros(level[-1], np.int64)
        before[node] = level[place] + owner
        char[node] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")

        ends, start, symbol, log = self._steps(before, char, n)
        first = ends.searchsorted(np.arange(len(before) + 1))
        marginals = np.zeros(len(before))
        for low, high in zip(level[1:-1], level[2:]):
            own = slice(first[low], first[high])
            total, at = marginals[start[own]] + log[own], first[low:high] - first[low]
            top = np.maximum.reduceat(total, at)
            marginals[low:high] = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, np.diff(first[low : high + 1]))), at))
        return Lattice(first, level[sizes] + rank, marginals, (start, symbol, log))

    def spelled(self, entry: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, id): sampled symbols with characters outside the vocabulary as the ids of their bytes."""
        odd = np.flatnonzero(symbol < 0)
        if not len(odd):
            return entry, symbol
        texts = [chr(-1 - c).encode("utf-8", "surrogatepass") for c in symbol[odd].tolist()]
        sizes = np.ones(len(symbol), np.int64)
        sizes[odd] = [len(t) for t in texts]
        ids = np.repeat(symbol, sizes)
        ids[ids < 0] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + self.first_byte
        return np.repeat(entry, sizes), ids


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tuple[dict[str, int], int]:
    """(piece text -> id, id of byte 0) of a SentencePiece model with byte fallback; word marks become spaces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = {
        model.id_to_piece(i).replace("▁", " "): i for i in range(model.get_piece_size())
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    return plain, model.piece_to_id("<0x00>")
