"""SentencePiece encoding and decoding by batched Viterbi.

A normalised text falls into words that no piece crosses. Words that a worker has not met yet
are grouped by length and advance together: for each end position, every start is tried for all
words at once. Hashes of the substrings are looked up among the sorted hashes of the pieces, and
the best start of each position is kept as a backpointer. Long words, as in texts without spaces,
are first cut wherever no piece that occurs in them crosses.

Unigram models take the path with the highest sum of scores. For BPE models a step is allowed
where the merges would leave the border between its piece and the one before untouched. Exactly
one allowed path leads to each position, and it is the one that merging finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlbase.llm.text import slices, texts_of

SPACE = "▁"
LONG_WORD = 32
MAX_WORDS = 300_000
MAX_PAIRS = 2_000_000
UNKNOWN_PENALTY = 10.0
TRAINER_SPEC, MODEL_TYPE, UNIGRAM, BPE = 2, 3, 1, 2
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a serialised message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at:at + size]
            at += size


def _kind(model: bytes) -> int:
    for field, value in _fields(model):
        if field == TRAINER_SPEC:
            return next((found for name, found in _fields(value) if name == MODEL_TYPE), UNIGRAM)
    return UNIGRAM


class Coder:
    """Encodes and decodes texts with the pieces of a model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bpe = _kind(model) == BPE
        if not self.bpe and _kind(model) != UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        size = self.library.piece_size()
        self.unknown = self.library.unk_id()
        self.names = [self.library.id_to_piece(k) for k in range(size)]
        plain = [k for k in range(size) if not (self.library.is_control(k) or self.library.is_unknown(k)
                                                or self.library.is_byte(k) or self.library.is_unused(k))]
        self.of_byte = {int(self.names[k][3:5], 16): k for k in range(size) if self.library.is_byte(k)}
        self.scores = np.array([self.library.get_score(k) for k in range(size)])
        self.by_name = {self.names[k]: k for k in plain}
        self.longest = max(map(len, self.by_name))
        hashes = np.array([self._hash(name) for name in self.by_name], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(list(self.by_name.values()))[order]
        self.scores[self.unknown] = min(self.scores[plain]) - UNKNOWN_PENALTY
        self.words: dict[str, np.ndarray] = {}
        self.pairs: dict[int, bool] = {}
        self.left_edge: dict[int, list] = {}
        self.right_edge: dict[int, list] = {}
        if self.bpe:
            self._learn_edges(sorted(plain, key=lambda k: (len(self.names[k]) > 1, -self.scores[k])))

    @staticmethod
    def _hash(name: str) -> np.uint64:
        value = int(_FACTOR)  # not zero, so that a zero character at the start changes the hash
        for letter in name:
            value = ((value ^ ord(letter)) * int(_FACTOR)) & (2**64 - 1)
            value ^= value >> 32
        return np.uint64(value)

    def _learn_edges(self, by_rank: list[int]) -> None:
        """For each piece, the parts at its two edges, each with the score of the merge that uses it up.

        The merge that makes a piece joins the two parts between which no earlier merge happens.
        """
        for piece in by_rank:
            name, score = self.names[piece], self.scores[piece]
            self.left_edge[piece] = [(piece, -np.inf)]
            self.right_edge[piece] = [(piece, -np.inf)]
            for cut in range(1, len(name)):
                left, right = self.by_name.get(name[:cut]), self.by_name.get(name[cut:])
                if left in self.left_edge and right in self.left_edge and self._untouched(left, right, but=piece):
                    self.left_edge[piece] += [(part, max(used, score)) for part, used in self.left_edge[left]]
                    self.right_edge[piece] += [(part, max(used, score)) for part, used in self.right_edge[right]]
                    break

    def _untouched(self, left: int, right: int, but: int | None = None) -> bool:
        """Whether no merge joins the end of one piece with the start of the next before both are complete."""
        for one, one_used in self.right_edge.get(left, [(left, -np.inf)]):
            for other, other_used in self.left_edge.get(right, [(right, -np.inf)]):
                joined = self.by_name.get(self.names[one] + self.names[other])
                if joined is not None and joined != but:
                    score = self.scores[joined]
                    if score > one_used and score >= other_used:
                        return False
        return True

    def _allowed(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """For each step, whether its piece may follow the one before."""
        codes, where = np.unique(before * len(self.names) + pieces, return_inverse=True)
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        verdicts = np.empty(len(codes), bool)
        for k, code in enumerate(codes.tolist()):
            known = self.pairs.get(code)
            if known is None:
                left, right = divmod(code, len(self.names))
                known = self.pairs[code] = self.unknown in (left, right) or self._untouched(left, right)
            verdicts[k] = known
        return verdicts[where]

    def _parts(self, word: str) -> list[str]:
        """A long word cut at all borders that no piece found in it crosses, so that its ids stay the same."""
        if len(word) <= LONG_WORD:
            return [word]
        letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        value = np.full(len(word), _FACTOR)
        opened = np.zeros(len(word) + 1, np.int64)
        for length in range(1, min(self.longest, len(word)) + 1):
            value = (value[:len(word) - length + 1] ^ letters[length - 1:]) * _FACTOR
            value ^= value >> np.uint64(32)
            if length > 1:
                at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
                starts = np.flatnonzero(self.keys[at] == value)
                opened[starts + 1] += 1
                opened[starts + length] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(opened)[1:len(word)] == 0) + 1).tolist(), len(word)]
        return [word[start:end] for start, end in zip(cuts, cuts[1:])]

    def _joined(self, parts: list[str]) -> bytes:
        """The ids of a text's parts; unknown characters in a row are one id."""
        joined = b"".join(map(self.words.__getitem__, parts))
        if self.of_byte or not joined:
            return joined
        ids = np.frombuffer(joined, np.int32)
        repeated = (ids[1:] == self.unknown) & (ids[:-1] == self.unknown)
        return ids[np.append(True, ~repeated)].tobytes()

    def _advance(self, words: list[str]) -> None:
        """Segment words of equal length, all at once, and remember their ids."""
        length, count = len(words[0]), len(words)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(count, length).astype(np.uint64)
        best = np.full((length + 1, count), -np.inf)
        best[0] = 0
        piece, start = np.zeros((length + 1, count), np.int64), np.zeros((length + 1, count), np.int64)
        found = {}
        for begin in range(length):
            value = np.full(count, _FACTOR)
            for end in range(begin + 1, min(length, begin + self.longest) + 1):
                value = (value ^ letters[:, end - 1]) * _FACTOR
                value ^= value >> np.uint64(32)
                at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
                ids = np.where(self.keys[at] == value, self.ids[at], -1)
                if end == begin + 1:
                    ids = np.where(ids < 0, self.unknown, ids)
                found[begin, end] = ids
        for end in range(1, length + 1):
            for begin in range(max(0, end - self.longest), end):
                ids = found.pop((begin, end))
                usable = np.flatnonzero((ids >= 0) & (best[begin] > -np.inf))
                if self.bpe and begin and len(usable):
                    usable = usable[self._allowed(piece[begin, usable], ids[usable])]
                gained = best[begin, usable] + (0 if self.bpe else self.scores[ids[usable]])
                better = gained > best[end, usable]
                usable = usable[better]
                best[end, usable], piece[end, usable], start[end, usable] = gained[better], ids[usable], begin
        for k, word in enumerate(words):
            end, path = length, []
            while end:
                begin = int(start[end, k])
                path.append((int(piece[end, k]), begin))
                end = begin
            ids: list[int] = []
            for number, begin in reversed(path):
                if number != self.unknown:
                    ids.append(number)
                elif self.of_byte:
                    ids += [self.of_byte[byte] for byte in word[begin].encode("utf-8", "replace")]
                elif not ids or ids[-1] != self.unknown:
                    ids.append(number)
            self.words[word] = np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each."""
        return self.encode_normalised(list(map(self.library.normalize, texts)))

    def encode_normalised(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that the model's rules have normalised already."""
        split = []
        for text in texts:
            words = _WORD.findall(text)
            if max(map(len, words), default=0) > LONG_WORD:
                words = [part for word in words for part in self._parts(word)]
            split.append(words)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        fresh = sorted({word for words in split for word in words if word not in self.words}, key=len)
        start = 0
        while start < len(fresh):
            stop = start + 1
            while stop < len(fresh) and len(fresh[stop]) == len(fresh[start]) and stop - start < 20_000:
                stop += 1
            self._advance(fresh[start:stop])
            start = stop
        return [self._joined(parts) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text that the ids stand for, spaces written as in the pieces."""
        if not self.of_byte:
            return "".join(map(self.names.__getitem__, ids.tolist()))
        if not hasattr(self, "spelled"):
            byte_of = {number: bytes([byte]) for byte, number in self.of_byte.items()}
            self.spelled = [byte_of.get(k) or name.encode() for k, name in enumerate(self.names)]
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder_of(model: bytes) -> Coder:
    """The worker's coder for this model, whose remembered words serve later tasks too."""
    return Coder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)`` for every row of ``(doc_id, text)``.

    ``restored`` tells whether decoding the ids gives the normalised text again, which fails only
    where a model without byte pieces meets an unknown character. A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        coder = coder_of(shared.value)
        for batch in slices(batches):
            texts = list(map(coder.library.normalize, texts_of(batch)))
            found = [np.frombuffer(ids, np.int32) for ids in coder.encode_normalised(texts)]
            sizes = np.array(list(map(len, found)))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(found)))
            restored = [coder.decode(each) == text for each, text in zip(found, texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), ids, pa.array(restored)],
                                             ["doc_id", "n_tokens", "ids", "restored"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, restored boolean"))
