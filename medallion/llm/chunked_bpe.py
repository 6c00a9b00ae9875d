"""BPE encoding and decoding that encodes chunks shared by many documents once.

Chunks end where a rolling hash of the last characters says so, so that a passage
is cut alike wherever it stands.  Documents that share chunks are sent to the same
task by the smallest hash among their chunks' ends, and a task encodes each chunk
that it meets once.  A cut may fall within a word: the word over each join is put
together again and re-encoded, which gives exactly the ids of the whole text,
since the tokenizer never merges over white space.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.rows import map_texts, read_bytes
from medallion.llm.word_encoder import WordEncoder, encode_whole, special_strings

#: A chunk has so many characters on average; must be a power of two.
CHUNK = 1024

#: Characters that the rolling hash looks back on.
LOOK_BACK = 16

#: Characters of chunks that an encoder remembers; the memory starts afresh when it is full.
REMEMBERED = 4 << 20

#: Characters of words that are still remembered when the next task begins, at most.
KEPT = 1 << 20

#: Python takes these for white space, the tokenizer doesn't.
ODD_SPACES = re.compile("[\x1c-\x1f]")


def rolling_hashes(text: str) -> np.ndarray:
    """A hash of the ``LOOK_BACK`` characters up to each one; the first few are left out."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) < LOOK_BACK:
        return np.empty(0, np.uint32)
    hashes, span = codes * np.uint32(0x9E3779B1), 1
    while span < LOOK_BACK:
        hashes ^= hashes >> np.uint32(15)
        hashes = hashes[:-span] * np.uint32(0x85EBCA6B) + hashes[span:]
        span *= 2
    return hashes ^ (hashes >> np.uint32(16))


def cut(text: str) -> list[str]:
    """The chunks of a text, which together are the text."""
    ends = np.flatnonzero(rolling_hashes(text) & np.uint32(CHUNK - 1) == 0) + LOOK_BACK
    return [text[a:b] for a, b in pairwise([0, *ends.tolist(), len(text)]) if a < b]


def sketch(text: str) -> int:
    """The smallest hash in a text: likely the same for texts that share most of their chunks."""
    hashes = rolling_hashes(text)
    return int(hashes.min()) if len(hashes) else len(text)


class ChunkEncoder:
    """Encodes texts chunk by chunk."""

    def __init__(self, definition: bytes):
        self.words = WordEncoder(definition)
        self.special = special_strings(definition)
        self.known: dict[str, tuple[str, bytes, str] | None] = {}
        self.size = 0

    def forget(self) -> None:
        """Start the memory of chunks and words afresh."""
        self.known.clear()
        self.words.clear()
        self.size = self.words.size = 0

    def learn(self, chunks: set[str]) -> None:
        """Encode the whole words of each new chunk; keep what stands before and after them as text."""
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        new = {chunk: chunk.split() for chunk in chunks.difference(self.known)}
        self.words.learn(word for words in new.values() for word in words)
        for chunk, words in new.items():
            self.size += len(chunk)
            if len(words) < 2 and not (chunk[:1].isspace() or chunk[-1:].isspace()):
                self.known[chunk] = None  # all within one word
                continue
            first = "" if chunk[0].isspace() else words.pop(0)
            last = "" if chunk[-1].isspace() or not words else words.pop()
            self.known[chunk] = first, b"".join(map(self.words.__getitem__, words)), last

    def parts(self, chunks: list[str]) -> list[bytes | str]:
        """Ids of the chunks of a text, and between them the words that lie over their joins."""
        parts, open_word = [], ""
        for chunk in chunks:
            if (found := self.known[chunk]) is None:
                open_word += chunk
                continue
            parts += [open_word + found[0], found[1]]
            open_word = found[2]
        return [part for part in (*parts, open_word) if part]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text."""
        plain = [not (self.special.search(text) or ODD_SPACES.search(text)) for text in texts]
        chunks = [cut(text) if ok else [] for text, ok in zip(texts, plain, strict=True)]
        self.learn({chunk for own in chunks for chunk in own})
        parts = list(map(self.parts, chunks))
        self.words.learn({part for own in parts for part in own if isinstance(part, str)})
        return [
            b"".join(self.words[part] if isinstance(part, str) else part for part in own) if ok else encode_whole(self.words.tokenizer, [text])[0]
            for text, own, ok in zip(texts, parts, plain, strict=True)
        ]


@lru_cache(maxsize=1)
def chunk_encoder(definition: bytes) -> ChunkEncoder:
    """The encoder of a tokenizer's definition, kept with what it remembers for a process's next tasks."""
    return ChunkEncoder(definition)


def check_words(definition: bytes) -> None:
    """Refuse a tokenizer whose words can't be encoded one by one."""
    parts = json.loads(definition)
    splits = json.dumps(parts["pre_tokenizer"] or {})
    if '"Removed"' not in splits or "\\\\s" not in splits or parts["decoder"] or parts["post_processor"] or not parts["added_tokens"]:
        raise ValueError("the tokenizer must drop white space between words, join tokens by spaces and have a special token")


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each text by the tokenizer file, and decode the ids again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers, one after the
    other) and decoded, a row for each input row.  Both equal what the
    ``tokenizers`` library gives for the whole text without added tokens.  A null
    or empty text has no ids.  Other columns are not read.
    """
    definition = read_bytes(docs.sparkSession, tokenizer_path)
    check_words(definition)
    sketched = map_texts(docs, {"near": "long"}, lambda: lambda texts: {"near": map(sketch, texts)}, keep=("doc_id", "text"))
    gathered = sketched.hint("rebalance", F.col("near"))

    def setup():
        encoder = chunk_encoder(definition)
        if encoder.words.size > KEPT:
            encoder.forget()

        def work(texts: list[str]) -> dict:
            ids = encoder.encode(texts)
            return {"ids": ids, "decoded": map(encoder.words.decode, ids)}

        return work

    return map_texts(gathered, {"ids": "binary", "decoded": "string"}, setup)
