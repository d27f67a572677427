"""SentencePiece encoding and decoding of whole batches of words with numpy.

A byte-pair model merges the best pair of neighbours until none is left.  Its result is the only
way to cut a word into pieces such that each two neighbours, encoded as one string, come out as
these same two pieces.  That makes it a shortest-path problem for the Viterbi algorithm: every
word position keeps the one piece that ends there and fits the piece before it.

Words of equal length advance together.  All substrings that end at a position are hashed from
prefix sums and looked up in the sorted hashes of the pieces; the best fitting candidate's start
is kept as the backpointer.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tidewatch.llm.pre_tokens import SPACE, processor

_BASE = 0x9E3779B97F4A7C15
_NEVER = np.int64(1 << 40)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all ranges in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


class PieceModel:
    """The pieces of a byte-pair model, how each is merged, and encoding by them."""

    def __init__(self, model: bytes):
        library = processor(model)
        ids = [
            i
            for i in range(library.get_piece_size())
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        ]
        pieces = [library.id_to_piece(i) for i in ids]
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        self.longest = max(map(len, pieces))
        self.power = _powers(_BASE, 1 << 10)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), 1 << 10)
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(hashes)
        self.padded = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.first = np.searchsorted(hashes[order], np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.keys, self.ids = hashes[order], np.array(ids, dtype=np.int32)[order]
        pieces = [pieces[i] for i in order]
        self.size = np.array([len(p) for p in pieces])
        scores = np.array([library.get_score(int(i)) for i in self.ids])
        _, self.rank = np.unique(-scores, return_inverse=True)
        self._merges(pieces)
        self._pairs = np.full(1 << 21, -1, dtype=np.int64)
        self._fits = np.zeros(1 << 21, dtype=bool)
        # What each id stands for, as bytes.
        plain = [b""] * library.get_piece_size()
        for i, p in zip(self.ids.tolist(), pieces):
            plain[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes.tolist()):
            plain[i] = bytes([b])
        self.plain_size = np.array([len(p) for p in plain])
        self.plain_start = np.cumsum(self.plain_size) - self.plain_size
        self.plain = np.frombuffer(b"".join(plain), dtype=np.uint8)

    def _hash(self, piece: str) -> int:
        return sum((c + 1) * _BASE * int(self.power[i]) for i, c in enumerate(map(ord, piece))) % (1 << 64)

    def _merges(self, pieces: list[str]) -> None:
        """For each piece the two pieces of its last merge, and when that happens."""
        n, at = len(pieces), {p: i for i, p in enumerate(pieces)}
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.made, self.reachable = np.full(n, -1, dtype=np.int64), self.size == 1
        rank = self.rank.tolist()
        for i, piece in enumerate(pieces):
            parts, last, when = list(piece), None, -1
            while len(parts) > 1:
                pairs = [(rank[j], k) for k in range(len(parts) - 1) if (j := at.get(parts[k] + parts[k + 1])) is not None]
                if not pairs:
                    break
                best, k = min(pairs)
                last, when = (parts[k], parts[k + 1]), max(when, best)
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1 and last:
                self.left[i], self.right[i] = at.get(last[0], -1), at.get(last[1], -1)
                self.made[i], self.reachable[i] = when, True

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, else -1: start at the first key with the same
        leading bits and go on while keys are smaller, which few are."""
        wanted = hashes.ravel()
        slot = self.first[wanted >> np.uint64(46)]
        key = self.padded[slot]
        behind = np.flatnonzero(key < wanted)
        while len(behind):
            slot[behind] += 1
            key[behind] = self.padded[slot[behind]]
            behind = behind[key[behind] < wanted[behind]]
        return np.where((key == wanted) & (slot < len(self.keys)), slot, -1).reshape(hashes.shape)

    def _check(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two pieces stay apart when encoded together: undo their merges, latest first,
        and see if at any time the neighbours would have merged before the next merge on record."""
        fits, live, a, b = np.ones(len(a), dtype=bool), np.arange(len(a)), a.copy(), b.copy()
        limit, right = np.full(len(a), _NEVER), np.zeros(len(a), dtype=bool)
        while len(live):
            joined = self._find(self.keys[a] + self.power[self.size[a]] * self.keys[b])
            rank = np.where(joined < 0, _NEVER, self.rank[joined])
            merged = (rank < limit) | ((rank == limit) & right & (joined >= 0))
            fits[live[merged]] = False
            when_a, when_b = self.made[a], self.made[b]
            right = when_b >= when_a
            limit = np.where(right, when_b, when_a)
            on = ~merged & (limit >= 0)
            a = np.where(right, a, self.right[a])[on]
            b = np.where(right, self.left[b], b)[on]
            live, limit, right = live[on], limit[on], right[on]
        return fits

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_check`` with a table of earlier answers; -1 stands for no piece and fits all."""
        pair = a.astype(np.int64) * len(self.keys) + b
        slot = (pair * 0x9E3779B1) >> 7 & (len(self._pairs) - 1)
        known = (self._pairs[slot] == pair) | (a < 0) | (b < 0)
        fits = self._fits[slot] | (a < 0) | (b < 0)
        new = np.flatnonzero(~known)
        if len(new):
            _, first, back = np.unique(pair[new], return_index=True, return_inverse=True)
            first = new[first]
            answer = self._check(a[first], b[first])
            self._pairs[slot[first]], self._fits[slot[first]] = pair[first], answer
            # Of pairs with one slot the last stays; both tables are written in the same order.
            fits[new] = answer[back]
        return fits

    def _encode_equal(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of one length, a row of code points each: (word, piece or -1 - code point)."""
        n, length = points.shape
        if length >= len(self.power):
            self.power = _powers(_BASE, 2 * length)
            self.inverse = _powers(pow(_BASE, -1, 1 << 64), 2 * length)
        sums = np.zeros((n, length + 1), dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE) * self.power[:length], axis=1, out=sums[:, 1:])
        last = np.full((n, length + 1), -1, dtype=np.int64)
        start = np.zeros((n, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            low = max(0, end - self.longest)
            found = self._find((sums[:, end : end + 1] - sums[:, low:end]) * self.inverse[low:end])
            row, column = np.nonzero(found >= 0)
            piece = found[row, column]
            fits = self.reachable[piece] & self.fit(last[row, low + column], piece)
            # Score of a candidate: 1 if it fits; a character that is no piece stands for itself.
            score = np.zeros(found.shape, dtype=np.int8)
            score[row[fits], column[fits]] = 1
            best = score.argmax(axis=1)
            every = np.arange(n)
            none = score[every, best] == 0
            start[:, end] = np.where(none, end - 1, low + best)
            last[:, end] = np.where(none, -1, found[every, best])
        words, tokens, at = [], [], np.full(n, length)
        live = np.arange(n)
        while len(live):
            piece = last[live, at[live]]
            at_start = start[live, at[live]]
            tokens.append(np.where(piece < 0, -1 - points[live, at_start].astype(np.int64), piece))
            words.append(live)
            at[live] = at_start
            live = live[at_start > 0]
        words, tokens = np.concatenate(words[::-1]), np.concatenate(tokens[::-1])
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has.  Words are written with U+2581."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        owner, tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for length in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == length)
            step = max(1, (1 << 21) // (length * min(length, self.longest)))
            for k in range(0, len(members), step):
                some = members[k : k + step]
                word, token = self._encode_equal(_code_points([words[i] for i in some]).reshape(len(some), length))
                owner.append(some[word])
                tokens.append(token)
        owner, tokens = np.concatenate(owner), np.concatenate(tokens)
        order = np.argsort(owner, kind="stable")
        owner, tokens = owner[order], tokens[order]
        ids = np.where(tokens >= 0, self.ids[np.maximum(tokens, 0)], 0)
        counts = np.ones(len(tokens), dtype=np.int64)
        foreign = np.flatnonzero(tokens < 0)
        texts = {p: chr(p).encode() for p in (-1 - np.unique(tokens[foreign])).tolist()}
        counts[foreign] = [len(texts[-1 - t]) for t in tokens[foreign].tolist()]
        ids = np.repeat(ids, counts)
        if len(foreign):
            at = ragged((np.cumsum(counts) - counts)[foreign], counts[foreign])
            ids[at] = self.bytes[np.frombuffer(b"".join(texts[-1 - t] for t in tokens[foreign].tolist()), dtype=np.uint8)]
        return ids.astype(np.int32), np.bincount(owner, counts, minlength=len(words)).astype(np.int64)


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)
