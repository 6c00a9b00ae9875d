"""Token counts of whole texts, without merging the words that are one token anyway."""

from __future__ import annotations

import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.rows import map_texts, read_bytes

#: A line feed, or a run of spaces with the word after it.  No vocabulary string
#: has a space behind another character, or a line feed, so no merge crosses these parts.
PARTS = re.compile(r"\n| *[^ \n]+| +")

#: Merged words a task remembers; the memory starts afresh when it is full.
REMEMBERED = 400_000


class PartCounts(dict):
    """Part of a text -> its number of tokens.

    It starts with the vocabulary strings that are proven to encode alone as one
    token.  Any other part is merged by the tokenizer when it is first asked for.
    """

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.check_vocabulary()
        self.single = self.single_tokens()
        super().__init__(self.single)

    def check_vocabulary(self) -> None:
        """Refuse a model under which parts could not be counted on their own."""
        pieces = map(self.tokenizer.id_to_piece, range(self.tokenizer.vocab_size()))
        if any("\n" in piece or re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("a vocabulary string of this model crosses words; use a model without such strings")
        if self.tokenizer.encode(" a  b ", out_type=str) != self.tokenizer.encode(" a  b ".replace(" ", "▁"), out_type=str):
            raise ValueError("this model alters spaces before it encodes")

    def single_tokens(self) -> dict[str, int]:
        """Vocabulary strings that the tokenizer gives back as one token when they stand alone."""
        surfaces = {self.tokenizer.id_to_piece(i).replace("▁", " ") for i in range(self.tokenizer.vocab_size())}
        return {part: 1 for part in surfaces if PARTS.fullmatch(part) and self.merged(part) == 1}

    def merged(self, part: str) -> int:
        # The tokenizer puts a space before each text: one that is there is left out,
        # and a part that follows a line feed is counted behind one.
        if part[0] == " ":
            return len(self.tokenizer.encode(part[1:])) if len(part) > 1 else 1
        return len(self.tokenizer.encode("\n" + part)) - 2

    def __missing__(self, part: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(self.single)
        count = self[part] = self.merged(part)
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty one has none."""
        if not text:
            return 0
        if "▁" in text:  # stands for a space inside the tokenizer
            text = text.replace("▁", " ")
        return sum(map(self.__getitem__, PARTS.findall(" " + text)))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of each text as the sentencepiece model at ``model_path`` gives them.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``),
    a row for each input row.  A null or empty text has 0 of each.  Begin and end
    tokens are not counted, and strings such as ``</s>`` in a text are plain text.
    Texts are never shortened.  Other columns are not read.
    """
    model = read_bytes(docs.sparkSession, model_path)

    def setup():
        counts = PartCounts(model)
        return lambda texts: {
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": [counts.count(text) for text in texts],
        }

    counted = map_texts(docs, {"n_bytes": "long", "n_tokens": "long"}, setup)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
