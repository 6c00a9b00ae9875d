"""Operators on texts against the tokenizers' libraries and brute force, on small rows with odd ones."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from medallion.llm import chunked_bpe, near_duplicates, packing, personal_data, quality_rules, repeated_passages, token_counts, toxicity

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
PROSE = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(12)]
# Made up for the tests: odd characters, special strings and personal data.
ODD = [
    None, "", " ", "\n", "a  b\n\n c ", "x ▁ y", "<s> a </s>", "a<|endoftext|>  b", "don't\x1cstop", "é é", "日本語 ñ", "a" * 900,
    "a b c a b c x", "q\n\nq\n q\nq", "mail a.b@c.example.org, +1 (555) 010-9999 10.0.0.300 10.0.0.1", "4111 1111 1111 1111",
]
TEXTS = [*PROSE, *ODD, PROSE[0], PROSE[1] + " " + PROSE[2][:450]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, TEXTS[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, content string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows_of(frame):
    rows = frame.collect()
    assert len(rows) == len(TEXTS) + 2
    return {row["doc_id"]: row for row in rows if row["doc_id"] is not None}


def test_token_counts_equal_the_library(docs):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = rows_of(token_counts.count_tokens(docs, path))
    assert [found[i]["n_tokens"] for i in range(len(TEXTS))] == [len(library.encode(text or "")) for text in TEXTS]


def test_ids_and_decoded_texts_equal_the_library(docs):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = rows_of(chunked_bpe.encode_and_decode(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_sequences_hold_every_token_without_gaps(docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    packed = packing.pack(packing.cut_into_pieces(docs, path, 64), 64).collect()
    ids, places = Counter(), {}
    for row in packed:
        ids[row["doc_id"]] += row["length"]
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in places.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 64
    assert all(ids[i] == len(library.encode(text or "", add_special_tokens=False).ids) + 1 for i, text in enumerate(TEXTS) if i != 3)
    assert len(places) <= 1.05 * sum(ids.values()) / 64 + 1


def test_packed_sequences_hold_the_token_ids(spark, docs):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id = 0"), "").collect()
    ids = np.concatenate([np.frombuffer(row["ids"], "<u4") for row in sorted(packed, key=lambda row: row["start"])])
    assert ids.tolist() == [*library.encode(TEXTS[0], add_special_tokens=False).ids, 0]


def check_repeats(found):
    starts = Counter(data[i : i + 400] for row in found for data in [(row["text"] or "").encode()] for i in range(len(data) - 399))
    for row in found:
        data = (row["text"] or "").encode()
        gone = {j for i in range(len(data) - 399) if starts[data[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert bytes(row["kept_bytes"]) == bytes(byte for i, byte in enumerate(data) if i not in gone)
        assert row["n_removed"] == len(gone)


def test_repeated_bytes_equal_brute_force(docs):
    check_repeats(repeated_passages.remove_repeated_passages(docs).collect())


def test_crowded_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 3)
    passage, texts = "".join(rng.choices("abcdef ", k=900)), []
    for i in range(150):
        # Parts of one passage, from too short to be cut to long ones, between other text.
        start = rng.choice([0, 0, 100, 250])
        part = passage[start : start + rng.choice([170, 250, 330, 390, 399, 400, 401, 450, 600])]
        before, after = ("".join(rng.choices("abcdef ", k=rng.choice([0, 3, 200, 500]))) for _ in range(2))
        texts.append(before + part + after)
    docs = spark.createDataFrame([*enumerate(texts), (150, texts[3])], "doc_id long, text string").repartition(3)
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(found) == 151 and any(row["n_removed"] for row in found)
    check_repeats(found)


def test_near_duplicates_are_found_and_others_stay(spark):
    words = PROSE[5].split()
    near = " ".join([*words[:20], "changed", *words[21:]])
    texts = [*PROSE, near, PROSE[3], "two words", "two  words", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("content", F.lit(1)).repartition(3)
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.find_near_duplicates(docs).collect()}
    groups = {frozenset(i for i in found if found[i] == one) for one in found.values()}
    assert {group for group in groups if len(group) > 1} == {frozenset({5, 12}), frozenset({3, 13}), frozenset({14, 15})}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(texts) - 3


def test_signatures_estimate_weighted_similarity():
    random_bags = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        runs = random_bags.integers(0, 2**63, 200, dtype=np.uint64)
        one, other = random_bags.integers(1, 9, (2, 200))
        first = near_duplicates.signatures([(runs, one), (runs, other)])
        errors.append((first[0] == first[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum())
    assert abs(np.mean(errors)) < 0.02


def test_personal_data_is_found_and_replaced(docs):
    found = rows_of(personal_data.find_personal_data(docs))
    mail = TEXTS.index(ODD[14])
    assert [(s["kind"], TEXTS[mail][s["start"] : s["end"]]) for s in found[mail]["spans"]] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1")]
    cleaned = rows_of(personal_data.remove_personal_data(docs))
    assert "<email>" in cleaned[mail]["text"] and cleaned[mail + 1]["text"] == "<card>"
    assert cleaned[0]["text"] == TEXTS[0]


def test_words_that_stand_only_beside_one_person_are_disclosing(spark):
    # Made up for the test.
    texts = [f"{PROSE[i][:90]} ask Zebulon under z@mail.example.org {PROSE[i][100:180]}" for i in range(6)] + PROSE * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["spans"] for row in personal_data.find_personal_data(docs).collect()}
    assert all("Zebulon" in {texts[i][s["start"] : s["end"]] for s in found[i] if s["kind"] == "word"} for i in range(6))
    assert not any(found[i] for i in range(6, len(texts)))


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    # Made up for the test.
    texts = [f"{PROSE[i][:90]} ask Zebulon under z@mail.example.org {PROSE[i][100:180]}" for i in range(11)]
    texts[0] = f"Zebulon! {PROSE[11]} {texts[0]}"
    texts += [f"{PROSE[11][:80]} zebulon {PROSE[0][:50]}", *PROSE, *(f"{i} {text}" for i in range(9) for text in PROSE)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [texts[row["doc_id"]][s["start"] : s["end"]] for s in row["spans"]] for row in personal_data.find_personal_data(docs).collect()}
    assert found[0].count("Zebulon") == 2 and found[11] == ["zebulon"]
    cleaned = {row["doc_id"]: row["text"] for row in personal_data.remove_personal_data(docs).collect()}
    assert not any("zebulon" in text.lower() for text in cleaned.values()) and cleaned[12] == texts[12]



def test_copies_of_a_text_do_not_hide_disclosing_words(spark):
    # Made up for the test.
    texts = [f"{PROSE[i][:90]} ask Zebulon under z@mail.example.org {PROSE[i][100:180]}" for i in range(11)]
    texts += [texts[0]] * 60 + [f"{i} {text}" for i in range(10) for text in PROSE]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [texts[row["doc_id"]][s["start"] : s["end"]] for s in row["spans"]] for row in personal_data.find_personal_data(docs).collect()}
    assert all(("Zebulon" in found[i]) == (i < 71) for i in found)



def test_a_name_beside_an_address_that_occurs_once_is_disclosing(spark):
    # Made up for the test.
    texts = [f"{i} {text}" for i in range(120) for text in PROSE] + [f"{PROSE[0][:90]} Zebulon z@mail.example.org {PROSE[1][:90]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = personal_data.find_personal_data(docs).where("size(spans) > 0").collect()
    spans = [(s["kind"], texts[row["doc_id"]][s["start"] : s["end"]]) for row in found for s in row["spans"]]
    assert ("word", "Zebulon") in spans and ("email", "z@mail.example.org") in spans and len(found) == 1



def test_quality_statistics_equal_brute_force(docs):
    for row in quality_rules.with_statistics(docs).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = len(words), sum(map(len, words)), sum(text.count(sign) for sign in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected


def test_rules_learn_a_threshold():
    rows = [{**dict.fromkeys(quality_rules.MEASURES, 1.0), "symbols_per_word": i % 10 / 10, "good": i % 10 < 6} for i in range(600)]
    (rule,) = quality_rules.learn_rules(rows)
    assert all(rule.holds(row) != row["good"] for row in rows)


def test_toxic_sentences_are_learnt_from_document_labels(spark):
    # Made up for the test.
    texts = [f"{PROSE[i % 12][: 80 + i]}. {'You awful fool! ' if i % 3 == 0 else ''}{PROSE[(i + 5) % 12][:90]}." for i in range(240)]
    docs = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    found = {row["doc_id"]: row for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert found[999]["score"] == 0
    assert all((found[i]["score"] >= 0.5) == (i % 3 == 0) for i in range(120, 240))
    assert "fool" in texts[120][found[120]["sentence_start"] : found[120]["sentence_end"]]


def test_toxic_words_are_known_by_any_ending(spark):
    # Made up for the test: no ending occurs twice.
    endings = ["".join(rng.choices("abcdeé", k=5)) + str(i) for i in range(240)]
    texts = [f"{PROSE[i % 12][: 80 + i]}. {f'Du blöder schuft{endings[i]}! ' if i % 3 == 0 else f'Du blöder {endings[i]}! '}{PROSE[(i + 5) % 12][:90]}." for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    found = {row["doc_id"]: row["score"] for row in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i in range(120, 240))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.find_near_duplicates(docs).isEmpty()
    assert repeated_passages.remove_repeated_passages(docs).isEmpty()
    assert personal_data.find_personal_data(docs).isEmpty()
    assert packing.pack(packing.cut_into_pieces(docs, tokenizer("byte_bpe_50k.json"))).isEmpty()


def test_stages_keep_the_documents_own_columns(spark, tmp_path):
    own = ["kept", "n_words", "n_bytes", "n_removed", "node", "row", "_row", "class", "content", "_content", "bands", "doc", "extra", "spans"]
    texts = [*PROSE, PROSE[3], None, "", f"{PROSE[2]} ask a.b@c.example.org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 12)) for i in range(15)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.select("doc_id", *(F.concat(F.lit(name), "doc_id").alias(name) for name in own), "text")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert len(rows) > 9 and all(row[column] == f"{column}{row['doc_id']}" for row in rows for column in own), name


def test_classes_of_a_crowd_of_edited_copies_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        words = list(base)
        for place in rng.sample(range(len(words)), rng.choice([1, 2, 3, 5, 7])):
            words[place] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    bags = [set(near_duplicates.bag(*near_duplicates.word_runs(near_duplicates.word_hashes(text))).tolist()) for text in texts]
    classes = list(range(len(texts)))
    for a, one in enumerate(bags):
        for b in range(a):
            if len(one & bags[b]) >= 0.8 * len(one | bags[b]) and classes[a] != classes[b]:
                classes = [classes[b] if of == classes[a] else of for of in classes]

    def groups(pairs):
        found = {}
        for doc_id, own in pairs:
            found.setdefault(own, set()).add(doc_id)
        return sorted(map(sorted, found.values()))

    result = near_duplicates.find_near_duplicates(docs).select("doc_id", "class_id").collect()
    assert groups(map(tuple, result)) == groups(enumerate(classes))


def test_repeated_words_of_a_text_of_a_million_words(spark):
    text = "concat(array_join(transform(sequence(1, 1000000), i -> cast(i as string)), ' '), ' x y z x y z')"
    docs = spark.range(1).selectExpr("id as doc_id", f"{text} as text")
    found = quality_rules.with_statistics(docs).select("n_words", "n_repeat_words").first()
    assert tuple(found) == (1_000_006, 6)


def test_next_task_uses_the_same_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    encoder = chunked_bpe.chunk_encoder(definition)
    ids = encoder.encode(PROSE)
    assert chunked_bpe.chunk_encoder(bytes(bytearray(definition))) is encoder
    encoder.forget()
    assert encoder.encode(PROSE) == ids


def test_packing_leaves_pieces_where_they_are(spark):
    pieces = spark.range(0, 5000, numPartitions=3).selectExpr("id", "id * 7 % 900 + 1 AS length", "repeat('x', 50) AS ids")
    packed = packing.pack(pieces)
    assert sorted(row["id"] for row in packed.collect()) == list(range(5000))
    # Each task's pieces keep the order in which they came.
    assert all(part == sorted(part) for part in packed.select("id").rdd.map(lambda row: row[0]).glom().collect())
    ends: dict[int, int] = {}
    for row in sorted(packed.collect(), key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 2048
