"""Token ids of whole texts, equal to those of the tokenizers library.

The merges are run by tiktoken, which does so several times faster from the same vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
_BLANKS_IN_A_ROW = re.compile(r"\s\s")
# Letters up to ÿ, digits, blanks and ASCII marks but the apostrophe, which can begin a piece of its own.
_NOT_PLAIN = re.compile(r"[^ \n!-&(-~À-ÖØ-öø-ÿ]")
_BLANK, _LETTER, _DIGIT, _MARK = range(4)
_KINDS = np.full(256, _LETTER, np.uint8)
_KINDS[:128] = [_LETTER if chr(k).isalpha() else _DIGIT if chr(k).isdigit() else _BLANK if chr(k).isspace() else _MARK
                for k in range(128)]


def _letters_for_bytes() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + k) for k, byte in enumerate(rest)}


def byte_level_encoder(definition: str) -> Callable[[str], bytes]:
    """From the JSON of a byte-level BPE tokenizer, a function from a text to its ids, 4 bytes each.

    The ids are those of the tokenizers library without special tokens. Only runs of white space
    need a split pattern that looks ahead, which is much slower.
    """
    parsed = json.loads(definition)
    byte_of = {letter: byte for byte, letter in _letters_for_bytes().items()}
    special = {token["content"] for token in parsed["added_tokens"]}
    ranks = {bytes(byte_of[letter] for letter in token): rank
             for token, rank in parsed["model"]["vocab"].items() if token not in special}
    single, runs = (tiktoken.Encoding("byte-level", pat_str=SPLIT + blanks, mergeable_ranks=ranks, special_tokens={})
                    for blanks in (r"|\s", r"|\s+(?!\S)|\s+"))

    def encode(text: str) -> bytes:
        coder = runs if _BLANKS_IN_A_ROW.search(text) else single
        return array("I", coder.encode_ordinary(text)).tobytes()

    return encode


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes that each id of a byte-level BPE tokenizer stands for."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    byte_of = {letter: byte for byte, letter in _letters_for_bytes().items()}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, rank in vocabulary.items():
        found[rank] = bytes(byte_of[letter] for letter in token)
    return found


def _with_word_ends(text: str) -> str:
    """A lower-case text as its words, digits and runs of marks, each followed by a zero byte, without white space."""
    letters = np.frombuffer(f"{text} ".encode(), np.uint8)
    kinds = _KINDS[letters]
    ends = (kinds[:-1] != kinds[1:]) | (kinds[:-1] == _DIGIT)
    kept = kinds[:-1] != _BLANK
    ends = ends[kept]
    spelled = np.zeros(len(ends) + np.count_nonzero(ends), np.uint8)
    spelled[np.arange(len(ends)) + np.cumsum(ends) - ends] = letters[:-1][kept]
    return spelled.tobytes().decode()


def word_end_encoder(definition: str) -> Callable[[str], bytes]:
    """From the JSON of a lower-case BPE tokenizer with word ends, a function from a text to its ids, 4 bytes each.

    The ids are those of the tokenizers library without special tokens. Plain text is merged by
    tiktoken, with a zero byte for the end of a word: a last letter and its word end are one symbol
    of the vocabulary, numbered before all merges, so they are joined first.
    """
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    parsed = json.loads(definition)
    byte_of = {letter: byte for byte, letter in _letters_for_bytes().items()}
    special = {token["content"] for token in parsed["added_tokens"]}
    ranks = {bytes(byte_of[letter] for letter in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): rank
             for token, rank in parsed["model"]["vocab"].items() if token not in special}
    coder = tiktoken.Encoding("word-end", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def plain_ids(text: str) -> bytes:
        if not text or text.isspace():
            return b""
        return array("I", coder.encode_ordinary(_with_word_ends(text.lower()))).tobytes()

    def encode(text: str) -> bytes:
        """Pieces with other characters are encoded apart from the plain text around them."""
        ids, done = [], 0
        while odd := _NOT_PLAIN.search(text, done):
            start = max(text.rfind(" ", done, odd.start()) + 1, done)
            end = text.find(" ", odd.end())
            end = len(text) if end < 0 else end
            odd_ids = whole.encode(text[start:end], add_special_tokens=False).ids
            ids += [plain_ids(text[done:start]), array("I", odd_ids).tobytes()]
            done = end
        return b"".join(ids) + plain_ids(text[done:])

    return encode


# Runs of spaces, whose merges have equal scores, and very long words, for which tiktoken is slow.
_NOT_FOR_TIKTOKEN = re.compile("  |▁|[^ ]{500}")


def piece_encoder(model: bytes) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """From a SentencePiece BPE model, a function from a text to its ids, and the bytes of each id's piece.

    The ids are those of the sentencepiece library, which runs several times slower than tiktoken.
    Characters are the symbols that merges start from: their bytes are joined before all merges.
    Texts with unknown characters, and all texts of models that change spaces or characters or
    have pieces of several words, are left to the library.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {k: library.id_to_piece(k) for k in range(len(library))}
    single = {int(piece[1:-1], 16): k for k, piece in pieces.items() if library.is_byte(k)}
    plain = {k: piece.replace("▁", " ").encode() for k, piece in pieces.items()
             if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k) or library.is_unused(k))}
    spelled = [plain.get(k, piece.encode()) for k, piece in pieces.items()]
    for byte, k in single.items():
        spelled[k] = bytes([byte])

    ranks = {bytes([byte]): byte for byte in range(256)}
    letters = [name for k, name in plain.items() if len(pieces[k]) == 1]
    merged = sorted((k for k in plain if len(pieces[k]) > 1), key=lambda k: (-library.get_score(k), k))
    for name in [name[:end] for name in letters for end in range(2, len(name) + 1)] + [plain[k] for k in merged]:
        ranks.setdefault(name, len(ranks))
    id_of = np.full(len(ranks), -1)
    for byte in single.keys() & range(128):
        id_of[byte] = single[byte]
    for k, name in plain.items():
        id_of[ranks[name]] = k
    coder = tiktoken.Encoding("pieces", pat_str=" [^ ]*", mergeable_ranks=ranks, special_tokens={})
    as_it_is = library.normalize("ﬁ  é ") == "▁ﬁ▁▁é▁" and not any("▁" in piece.lstrip("▁") for piece in pieces.values())

    def encode(text: str) -> np.ndarray:
        spaced = f" {text}"
        if as_it_is and text and not _NOT_FOR_TIKTOKEN.search(spaced):
            found = id_of[coder.encode_ordinary(spaced)]
            if found.min() >= 0:
                return found
        return np.array(library.encode(text, num_threads=1), np.int64)

    return encode, spelled
