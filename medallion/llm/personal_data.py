"""Personal data in texts, and words that would give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by their
form.  A word beside them can disclose as much: if a word hardly occurs but near one
entity, it tells a reader who is meant.  The pointwise mutual information of word
and entity, estimated over the corpus, against the information of the entity itself
says how much of it a word discloses; words above a threshold are removed as well,
wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.llm.graph import Steps
from medallion.llm.rows import bundled, map_texts, unbundled

KINDS = ("email", "ip", "card", "phone", "word")

#: Words to each side of an entity that can disclose it.
NEAR = 6

#: Share of an entity's information that a word may disclose.
DISCLOSED = 0.9

#: Texts that count as seen with each entity besides its own, with words as frequent as
#: in the whole corpus.  The fewer texts an entity has, the rarer a word must be to tell.
PRIOR = 1

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _emails(text: str) -> list[tuple[int, int]]:
    # From each @ backwards: searching forwards would try every start in long words.
    found, last = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            last = match.end()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, str, int, str]]:
    """(start, kind, end, value without punctuation) of all entities, in order."""
    found = [(start, "email", end, text[start:end].lower()) for start, end in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), "ip", match.end(), match[0]))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), "card", match.end(), digits))
    if "+" in text:
        for match in _PHONE.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if 9 <= len(digits) <= 15:
                found.append((match.start(), "phone", match.end(), digits))
    return sorted(found, key=lambda one: (one[0], KINDS.index(one[1])))


def _free_words(text: str, entities: list[tuple[int, str, int, str]]) -> list[re.Match]:
    """The words of a text that touch no entity, in order."""
    words, taken = [], iter(sorted((start, end) for start, _, end, _ in entities))
    start, end = next(taken, (len(text), len(text)))
    for word in _WORD.finditer(text):
        while end <= word.start() and start < len(text):
            start, end = next(taken, (len(text), len(text)))
        if word.end() <= start:
            words.append(word)
    return words


def _neighbours(text: str, entities: list[tuple[int, str, int, str]]) -> list[dict]:
    """The nearest words on each side of each entity."""
    if not entities:
        return []
    words = _free_words(text, entities)
    starts, found = [word.start() for word in words], []
    for start, kind, end, value in entities:
        left, right = bisect_left(starts, start), bisect_left(starts, end)
        near = words[max(left - NEAR, 0) : left] + words[right : right + NEAR]
        found += [{"entity": f"{kind} {value}", "word": word[0]} for word in near]
    return found


def _occurrences(text: str, words: list[str]) -> list[dict]:
    """Where a text has any of the words outside its entities."""
    wanted = set(words)
    found = (word for word in _free_words(text, find_entities(text)) if word[0].lower() in wanted)
    return [{"kind": "word", "start": word.start(), "end": word.end()} for word in found]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end in characters; by start, then kind) of each whole text.

    Kinds are email, ip, card, phone, and word for words that disclose one of them.
    A row for each input row; a null or empty text has no spans.
    """
    spans, extra = _spans(docs)
    return _combined(spans, extra)


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all personal data in the texts by its kind, such as ``<email>``; other columns stay.

    A null text becomes an empty one.  Repeated rows are each cleaned.
    """
    _, extra = _spans(docs)

    def setup():
        def clean(text: str, more: list[dict] | None) -> str:
            spans = [(start, end, kind) for start, kind, end, _ in find_entities(text)]
            spans += [(one["start"], one["end"], "word") for one in more or ()]
            parts, done = [], 0
            for start, end, kind in sorted(spans):
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, end)
            return "".join([*parts, text[done:]])

        return lambda texts, more: {"cleaned": map(clean, texts, more)}

    joined = bundled(docs, _content().alias("content")).join(extra, "content", "left")
    cleaned = map_texts(joined, {"cleaned": "string"}, setup, keep=("doc",), given=("extra",))
    return unbundled(cleaned.withColumnRenamed("cleaned", "text"), docs.columns)


def _content() -> Column:
    """A digest of the text, equal for copies."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans found by form (with a digest of the text), and those of disclosing words for each digest."""
    steps = Steps(docs.sparkSession, "personal-data")

    def setup():
        def work(texts: list[str]) -> dict:
            entities = [find_entities(text) for text in texts]
            return {
                "spans": [[{"kind": kind, "start": start, "end": end} for start, kind, end, _ in own] for own in entities],
                "near": map(_neighbours, texts, entities),
            }

        return work

    near = "array<struct<entity:string,word:string>>"
    texts = docs.select("doc_id", "text", _content().alias("content"))
    found = steps.save(map_texts(texts, {"spans": _SPANS, "near": near}, setup, ("doc_id", "content")))
    pairs = found.select("content", F.inline("near")).withColumn("word", F.lower("word"))
    together = pairs.groupBy("entity", "word").agg(F.countDistinct("content").alias("both"))
    together = steps.save(together)
    entities = pairs.groupBy("entity").agg(F.countDistinct("content").alias("with_entity"))
    # How many different texts hold each of these words, near an entity or not: copies share one count.
    copies = found.groupBy("content").agg(F.count("*").alias("copies"))
    repeated = steps.save(copies.where("copies > 1"))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word")
    wanted = steps.save(together.select("word").distinct())
    shared = texts.join(repeated, "content", "left").select(words, (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    # Each task sums its own words before they meet those wanted, so that no word is moved once for each text.
    holders = shared.groupBy("word").agg(F.round(F.sum("share")).alias("with_word")).join(wanted, "word", "left_semi")
    total = copies.count()
    information = F.log(total / F.col("with_entity"))
    usual = F.greatest("with_word", "both") / total
    mutual = F.log((F.col("both") + PRIOR * usual) / (F.col("with_entity") + PRIOR) / usual)
    telling = steps.save(
        together.join(entities, "entity").join(holders, "word")
        .where((information > 0) & (mutual >= DISCLOSED * information)).select("word").distinct()
    )
    # They tell as much elsewhere, so all texts are searched for them.
    holding = texts.select("content", words).join(telling, "word", "left_semi").groupBy("content").agg(F.collect_set("word").alias("words"))

    def search():
        return lambda texts, words: {"extra": map(_occurrences, texts, words)}

    marked = texts.join(steps.save(holding), "content")
    extra = map_texts(marked, {"extra": _SPANS}, search, ("content",), given=("words",)).dropDuplicates(["content"])
    return found.drop("near"), steps.save(extra)


def _combined(found: DataFrame, extra: DataFrame) -> DataFrame:
    joined = found.join(extra.withColumnRenamed("content", "_content"), F.col("content") == F.col("_content"), "left")
    everything = F.concat("spans", F.coalesce("extra", F.array().cast(_SPANS)))
    ranked = F.transform(everything, lambda span: F.struct(
        span["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).alias("rank"), span["end"].alias("end"), span["kind"].alias("kind")
    ))
    ordered = F.transform(F.sort_array(ranked), lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return joined.withColumn("spans", ordered).drop("content", "_content", "extra")
