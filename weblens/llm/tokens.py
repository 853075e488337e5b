"""Token ids of whole texts, from the public ``tokenizers`` library.

Byte-level vocabularies split every text before a space that a visible
character follows, so the pieces between such places can be encoded one by one
and their ids joined. Words repeat far more than texts do: an encoder remembers
the ids of the pieces it met. A new piece is cut into words, numbers and
punctuation as the vocabulary's own rule cuts it, and only those not yet known
go to the library's model. A tokenizer without that property, and any text in
which a longer run of white space crosses such a place, is encoded whole.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby

REMEMBERED_PIECES = 1_000_000


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer_digest(path: str) -> str:
    """A digest of the vocabulary file and the library's version: equal digests give equal ids."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()


def _little_endian(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible ones as they are, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(others)}


def _characters(kinds: str) -> str:
    """The characters of some general categories, as ranges of a pattern.

    Only those that had their category in Unicode 3.2 already, so that every
    version of the library sorts them alike.
    """
    then, now = unicodedata.ucd_3_2_0.category, unicodedata.category
    codes = [x for x in range(0x10000) if now(chr(x))[0] in kinds and then(chr(x))[0] == now(chr(x))[0]]
    runs = [[x for _, x in run] for _, run in groupby(enumerate(codes), lambda at: at[1] - at[0])]
    return "".join(f"\\u{run[0]:04x}-\\u{run[-1]:04x}" for run in runs)


@lru_cache(maxsize=1)
def _words() -> re.Pattern[str]:
    """How byte-level vocabularies cut a text; characters that the pattern leaves out match nothing."""
    runs = "".join(f"| ?[{_characters(kinds)}]+" for kinds in ("L", "N", "MPS"))
    return re.compile(rf"'(?:[stmd]|re|ve|ll){runs}|[ \t\n\r]+(?![^ \t\n\r])|[ \t\n\r]+")


class _Pieces(dict[str, bytes]):
    """Ids of the pieces met; a new piece is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids


class Encoder:
    """Encodes texts without special tokens, truncation or padding."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        added = spec.get("added_tokens") or []
        split = spec.get("pre_tokenizer") or {}
        self.marks = [x["content"] for x in added]
        self.by_piece = (
            spec.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space", True)
            and not any(x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"] for x in added)
        )
        self.letters = "".join(sorted(letters := byte_letters(), key=letters.__getitem__))
        self.words = _words()
        self.remembered = remembered
        # Two generations, so that pieces no longer met are forgotten.
        self.known = _Pieces(self._encode_piece)
        self.older: dict[str, bytes] = {}

    def _ask(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [_little_endian(x.ids) for x in found]

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of a piece not in ``known``; ``KeyError`` if they depend on its neighbours."""
        if piece in self.older:
            return self.older[piece]
        if piece[:1] == " " and piece[:2].isspace():
            raise KeyError(piece)
        words = self.words.findall(piece)
        if words == [piece]:
            spelled, _ = codecs.charmap_decode(piece.encode(), "strict", self.letters)
            return _little_endian([token.id for token in self.model.tokenize(spelled)])
        if "".join(words) != piece:
            return self._ask([piece])[0]
        return b"".join([self.known[word] for word in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return self._ask(texts)
        out: list[bytes | None] = []
        for text in texts:
            if len(self.known) > self.remembered // 2:
                self.known, self.older = _Pieces(self._encode_piece), self.known
            ids = None
            if "\0" not in text and not any(mark in text for mark in self.marks):
                try:
                    ids = b"".join(map(self.known.__getitem__, text.replace(" ", "\0 ").split("\0")))
                except KeyError:
                    pass
            out.append(ids)
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, self._ask([texts[i] for i in whole]), strict=True):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and Python process, kept between tasks."""
    return Encoder(path)
