"""Encoding and decoding by sentencepiece models whose vocabulary is made of merges.

Each part of a text starts as single characters.  An agenda holds the adjacent pairs
of symbols that make up a vocabulary string, the best score first and, of equal ones,
the leftmost.  The first pair on it is merged, and the pairs that it forms with its
neighbours join the agenda, until none is left.  Characters outside the vocabulary
become their bytes.  The short parts of a batch are merged together, the first pair on
each one's agenda at a time.  Each batch of parts is checked against the sentencepiece
library as it is encoded.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from operator import add

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from medallion.llm.rows import map_texts, read_bytes

#: A line feed, or a run of spaces with the word after it.  No vocabulary string
#: has a space behind another character, or a line feed, so no merge crosses these parts.
PARTS = re.compile("\n|▁*[^▁\n]+|▁+")

#: Characters of parts that a task remembers; the memory starts afresh when it is full.
REMEMBERED = 2 << 20

#: Parts of up to so many characters are merged together.
SHORT = 24

_NONE = np.int64(1) << 62
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class DifferentIds(ValueError):
    """The library encodes a part in another way, so the model isn't one of merges alone."""


def _one_by_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


class Pairs:
    """Pairs of vocabulary strings that make up another one, by their ids; the last entry stands for no such pair."""

    def __init__(self, ids: dict[str, int], ranks: dict[str, int]):
        found = sorted(
            ((ids[piece[:i]] << 32) + ids[piece[i:]], ranks[piece] << 32, own)
            for piece, own in ids.items() for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids
        )
        self.keys, self.ranks, self.made = (np.array(column, np.int64) for column in zip(*found, (_NONE, _NONE, -1), strict=True))

    def entries(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """The entry of each pair whose symbols stand together."""
        keys = (left << 32) + right
        found = np.searchsorted(self.keys, keys)
        return np.where(together & (self.keys[found] == keys), found, len(self.keys) - 1)


class PieceEncoder:
    """Encodes and decodes whole texts, remembering parts met before."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.bytes_to_ids = {}
        self.surfaces = [piece.replace("▁", " ").encode() for piece in pieces]
        scores, self.ids = {}, {}
        for i, piece in enumerate(pieces):
            if self.library.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.bytes_to_ids[value] = i
                self.surfaces[i] = bytes([value])
            elif self.library.is_control(i):
                self.surfaces[i] = b""
            elif self.library.is_unknown(i):
                self.surfaces[i] = self.library.decode([i]).encode()
            else:
                scores[piece], self.ids[piece] = self.library.get_score(i), i
        # Vocabulary strings by falling score; equal scores share a rank.
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.led = {i for piece, i in self.ids.items() if piece[0] == "▁"}
        self.pairs = Pairs(self.ids, self.ranks)
        self.usual = frozenset(piece for piece in self.ids if len(piece) == 1)
        self.characters = np.full(0x110000, -1, np.int64)
        self.characters[[ord(character) for character in self.usual]] = [self.ids[character] for character in self.usual]
        self.check_model(pieces)
        self.known: dict[str, bytes] = {}
        self.size = 0
        codecs.register_error("one replacement a byte", _one_by_one)

    def check_model(self, pieces: list[str]) -> None:
        """Refuse a model under which parts could not be encoded on their own, or that alters texts."""
        if any("\n" in piece or re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("a vocabulary string of this model crosses words; use a model without such strings")
        if len(self.bytes_to_ids) < 256 or self.library.decode(self.library.encode(" a  Åﬁ ")) != " a  Åﬁ ":
            raise ValueError("the model must keep texts as they are and have a symbol for each byte")

    def merge(self, part: str) -> list[str]:
        """The symbols of a part after all merges."""
        ranks, last = self.ranks, len(part) - 1
        symbols, before, after = list(part), list(range(-1, last)), list(range(1, last + 2))
        # A pair on the agenda is one number, its rank and then the place of its left symbol.
        agenda = [(ranks[pair] << 32) + i for i, pair in enumerate(map(add, symbols, symbols[1:])) if pair in ranks]
        heapify(agenda)
        while agenda:
            first = heappop(agenda)
            left = first & 0xFFFFFFFF
            symbol, right = symbols[left], after[left]
            # Either symbol may have been merged with another since.
            if not symbol or right > last or ranks.get(pair := symbol + symbols[right]) != first >> 32:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = right = after[right]
            if right <= last:
                before[right] = left
                if (rank := ranks.get(pair + symbols[right])) is not None:
                    heappush(agenda, (rank << 32) + left)
            if (right := before[left]) >= 0 and (rank := ranks.get(symbols[right] + pair)) is not None:
                heappush(agenda, (rank << 32) + right)
        return list(filter(None, symbols))

    def part_ids(self, part: str) -> list[int]:
        """Ids of a part; a symbol that isn't in the vocabulary gives those of its bytes."""
        ids = []
        for symbol in self.merge(part):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += map(self.bytes_to_ids.__getitem__, symbol.encode())
        return ids

    def short_ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short parts, one after the other, and how many each has; all their characters are vocabulary strings."""
        symbols = self.characters[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64))
        # Each symbol carries the entry of its pair with the next one.
        entries = self.pairs.entries(symbols, np.roll(symbols, -1), owner == np.append(owner[1:], -1))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(self.pairs.ranks[entries] + np.arange(len(entries)), starts)
            ended = np.repeat(best >= _NONE, np.diff(starts, append=len(owner)))
            done.append((owner[ended], symbols[ended]))
            left = best[best < _NONE] & 0xFFFFFFFF
            symbols[left] = self.pairs.made[entries[left]]
            kept = ~ended
            kept[left + 1] = False
            merged = (np.cumsum(kept) - 1)[left]
            symbols, owner, entries = symbols[kept], owner[kept], entries[kept]
            for places in (merged, merged[merged > 0] - 1):
                after = np.minimum(places + 1, len(symbols) - 1)
                entries[places] = self.pairs.entries(symbols[places], symbols[after], (after > places) & (owner[places] == owner[after]))
        owner, symbols = (np.concatenate(column) for column in zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(parts))

    def learn(self, parts: Iterable[str]) -> None:
        """Encode the parts that aren't known yet, and check them all against the library."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        new = [part for part in set(parts) if part not in self.known]
        if not new:
            return
        plain = [len(part) <= SHORT and self.usual.issuperset(part) for part in new]
        short, long = ([part for part, ok in zip(new, plain, strict=True) if ok == kind] for kind in (True, False))
        new = short + long
        ids, sizes = self.short_ids(short) if short else (np.empty(0, np.int64), [])
        others = list(map(self.part_ids, long))
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.int32)]).astype("<i4")
        ends = np.cumsum([*sizes, *map(len, others)]).tolist()
        # The library puts a space before each text, so one that is there is left out, and
        # any other part stands behind a line feed.
        led = [len(part) > 1 and part[0] == "▁" for part in new]
        found = self.library.encode([part[1:] if ok else "\n" + part for part, ok in zip(new, led, strict=True)])
        found = [whole if ok else whole[2:] for whole, ok in zip(found, led, strict=True)]
        if not np.array_equal(ids, np.fromiter(chain.from_iterable(found), np.int32)) or ends != list(accumulate(map(len, found))):
            raise DifferentIds("the library encodes some parts of these texts in another way")
        data = ids.tobytes()
        self.known.update((part, data[4 * start : 4 * end]) for part, start, end in zip(new, [0, *ends], ends))
        self.size += sum(map(len, new))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text, as the library's ``encode`` gives them."""
        parts = [PARTS.findall("▁" + text.replace(" ", "▁")) if text else [] for text in texts]
        self.learn(part for own in parts for part in own)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4") for own in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids without control symbols, as the library's ``decode`` gives it."""
        ids = ids.tolist()
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "one replacement a byte")
        # The space put before each text goes, unless it was encoded as a byte.
        return text[1:] if next((i for i in ids if self.surfaces[i]), None) in self.led else text


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text by the sentencepiece model at ``model_path``, and decode the ids again.

    Returns doc_id, ids and decoded, a row for each input row.  Both equal what the
    library gives for the whole text without begin and end ids.  A null or empty text
    has no ids.  Strings such as ``</s>`` in a text are plain text.  Other columns are
    not read.
    """
    model = read_bytes(docs.sparkSession, model_path)

    def setup():
        encoder = PieceEncoder(model)

        def work(texts: list[str]) -> dict:
            ids = encoder.encode(texts)
            return {"ids": ids, "decoded": map(encoder.decode, ids)}

        return work

    return map_texts(docs, {"ids": "array<int>", "decoded": "string"}, setup)
