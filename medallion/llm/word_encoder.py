"""Encoding of words by a ``tokenizers`` file, remembering words met before."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

#: Characters of words that a task remembers, in about 30 times as many bytes; the memory starts afresh when it is full.
REMEMBERED = 6 << 20

#: Words encoded at once, as one text: alone, each would take the library several times as long.
AT_ONCE = 4096


def load_tokenizer(definition: bytes) -> Tokenizer:
    """The tokenizer of a file's content, without its truncation and padding, for use by one task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; idle threads would keep others busy
    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(definition: bytes) -> re.Pattern:
    """Matches the strings that the tokenizer takes out of a text before anything else."""
    added = [token["content"] for token in json.loads(definition)["added_tokens"]]
    return re.compile("|".join(map(re.escape, added)) if added else r"(?!)")


def encode_whole(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Ids of each text as little-endian unsigned 32-bit integers, without tokens around it."""
    found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(one.ids, "<u4").tobytes() for one in found]


class WordEncoder(dict):
    """Word -> its ids, for tokenizers that drop white space between words.

    Words must not hold a special string: one of them stands between the words that
    are encoded together, so that their ids can be told apart.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size(with_added_tokens=True))]
        mark = json.loads(definition)["added_tokens"][0]
        self.mark, self.mark_id = mark["content"], mark["id"]
        self.size = 0

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that aren't known yet."""
        if self.size > REMEMBERED:
            self.clear()
            self.size = 0
        new = [word for word in set(words) if word not in self]
        for start in range(0, len(new), AT_ONCE):
            lot = new[start : start + AT_ONCE]
            (ids,) = encode_whole(self.tokenizer, [self.mark.join(lot)])
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark_id)).tolist()
            self.update((word, ids[a:b]) for word, a, b in zip(lot, [0, *(end + 4 for end in ends)], [*ends, len(ids)], strict=True))
        self.size += sum(map(len, new))

    def decode(self, ids: bytes) -> str:
        """The text of ids under a tokenizer without a decoder: its tokens, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
