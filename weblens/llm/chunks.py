"""Encode and decode whole texts, reusing the ids of content-defined chunks.

A rolling hash over the last bytes decides where a text is cut, so passages that
documents share fall into equal chunks wherever they stand. Each worker encodes
a chunk once and remembers its ids. The ids near a cut may differ from those of
the whole text, so every join is repaired: the text around it is encoded anew,
from the last place before the cut to the first one after it at which chunk and
whole text are certain to split alike. A chunk without such a place is encoded
together with its neighbours.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tokens import Encoder, byte_letters, encoder
from weblens.llm.words import U64, in_chunks, mix, text_bytes

# Bytes that the rolling hash sees, and the average and the least length of a chunk.
WINDOW, AVERAGE, LEAST = 8, 2048, 256
# Characters of chunks whose ids a worker remembers.
REMEMBERED_CHARACTERS = 8 << 20
# Bytes hashed, and ids decoded, at a time, so that a very long text needs little more than its own size.
SLICE = 1 << 20
# Byte-level vocabularies split before a space that a visible character follows.
SPLIT = re.compile(r" (?=\S)")


def _marks(data: np.ndarray, begin: int) -> np.ndarray:
    """Places in a slice of ``data`` after which the rolling hash asks for a cut, never inside a character."""
    seen = data[max(0, begin - WINDOW) : begin + SLICE]
    rolling = seen.astype(U64)
    for k in range(1, WINDOW):
        rolling[k:] |= seen[:-k].astype(U64) << U64(8 * k)
    places = np.flatnonzero(mix(rolling) < U64((1 << 64) // AVERAGE)) + max(0, begin - WINDOW) + 1
    places = places[(places > begin) & (places < len(data))]
    return places[(data[places] & 0xC0) != 0x80]


def chunk_texts(texts: pa.Array) -> list[list[str]]:
    """Each text cut where the hash of its last bytes says so; chunks joined give the text, null counts as empty."""
    data, bounds = text_bytes(texts)
    marks = np.concatenate([_marks(data, begin) for begin in range(0, max(1, len(data)), SLICE)])
    raw, out = data.tobytes(), []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        chunks = []
        for cut in marks[np.searchsorted(marks, begin + WINDOW) : np.searchsorted(marks, end)].tolist():
            if cut - begin >= LEAST:
                chunks.append(raw[begin:cut].decode())
                begin = cut
        if begin < end:
            chunks.append(raw[begin:end].decode())
        out.append(chunks)
    return out


def certain_part(chunk: str) -> tuple[int, int] | None:
    """The first and the last place at which a chunk splits like any text that holds it; None if there is none."""
    first = SPLIT.search(chunk)
    if first is None:
        return None
    last = chunk.rfind(" ", 0, -1)
    while chunk[last + 1].isspace():
        last = chunk.rfind(" ", 0, last)
    return first.start(), last


class ChunkEncoder:
    """Token ids of whole texts, put together from remembered chunks and repaired joins."""

    def __init__(self, base: Encoder, remembered: int = REMEMBERED_CHARACTERS):
        self.base, self.remembered = base, remembered
        # Chunk -> (first certain place, last one, ids between them); two generations, so that old ones are forgotten.
        self.known: dict[str, tuple[int, int, bytes]] = {}
        self.older: dict[str, tuple[int, int, bytes]] = {}
        self.held = 0

    def _learn(self, chunks: set[str]) -> None:
        if self.held > self.remembered // 2:
            self.known, self.older, self.held = {}, self.known, 0
        self.held += sum(map(len, chunks.difference(self.known)))
        again = chunks.intersection(self.older).difference(self.known)
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        places = [(chunk, certain_part(chunk)) for chunk in chunks.difference(self.known)]
        places = [(chunk, place) for chunk, place in places if place]
        ids = self.base.encode([chunk[first:last] for chunk, (first, last) in places])
        self.known.update((chunk, (*place, x)) for (chunk, place), x in zip(places, ids, strict=True))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.base.by_piece:  # no place is certain to split alike
            return self.base.encode(texts.fill_null("").to_pylist())
        split = chunk_texts(texts)
        self._learn({chunk for chunks in split for chunk in chunks})
        parts: list[list[bytes | int]] = []
        joins: list[str] = []
        for chunks in split:
            row, open_text = [], ""
            for chunk in chunks:
                found = self.known.get(chunk)
                if found is None:
                    open_text += chunk
                    continue
                first, last, ids = found
                row += [len(joins), ids]
                joins.append(open_text + chunk[:first])
                open_text = chunk[last:]
            row.append(len(joins))
            joins.append(open_text)
            parts.append(row)
        repaired = self.base.encode(joins)
        return [b"".join(repaired[x] if isinstance(x, int) else x for x in row) for row in parts]


class Decoder:
    """Texts of token ids, special tokens included."""

    def __init__(self, base: Encoder, path: str):
        self.library = base.library
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokens: list[bytes] | None = None
        if (spec.get("decoder") or {}).get("type") == "ByteLevel":
            letters = byte_letters()
            special = {x["id"]: x["content"].encode() for x in spec.get("added_tokens") or []}
            size = self.library.get_vocab_size(with_added_tokens=True)
            spelled = ((i, self.library.id_to_token(i) or "") for i in range(size))
            self.tokens = [special.get(i) or bytes(letters[c] for c in token) for i, token in spelled]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's UTF-8 bytes."""
        if self.tokens is None:
            return self.library.decode(ids.tolist(), skip_special_tokens=False).encode()
        slices = (ids[i : i + SLICE].tolist() for i in range(0, len(ids), SLICE))
        raw = b"".join(b"".join(map(self.tokens.__getitem__, part)) for part in slices)
        return raw.decode(errors="replace").encode()


@lru_cache(maxsize=2)
def _worker(path: str) -> tuple[ChunkEncoder, Decoder]:
    """One encoder and decoder per vocabulary and Python process, kept between tasks."""
    base = encoder(path)
    return ChunkEncoder(base), Decoder(base, path)


def round_trip(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``: a text's token ids and the text that they decode to.

    Special strings inside a text become their tokens; nothing else is added,
    cut off or padded. A null text is the empty text. Repeated rows and null ids
    are kept; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunked, decoder = _worker(tokenizer)
        for batch in in_chunks(batches, "text"):
            found = [np.frombuffer(x, "<u4").astype(np.int32) for x in chunked.encode(batch["text"])]
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found)))
            texts = pa.array(map(decoder.decode, found), pa.binary()).cast(pa.string())
            yield pa.record_batch([batch["doc_id"], ids, texts], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
