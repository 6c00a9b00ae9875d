"""Piece encoding, clustering and ranked search against the library and brute force, on small rows with odd ones."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from medallion.llm import centroid_clusters, lexical_search, queries, sentence_pieces

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdeéÑ9", k=rng.randint(1, 6))) for _ in range(80)]
PROSE = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(60)]
# Made up for the test: odd characters and strings that look like symbols of a vocabulary.
ODD = [
    None, "", " ", "   ", "\n", " a  b\n\n c ", "x ▁ y", "▁▁", "<s> a </s><unk>", "<0x41>", "日本語 \U0001f600\x00", "a\r\nb\tc", "é é",
    "ab" * 50_000, " " * 3_000, "\n" * 50,
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_and_decoded_texts_equal_the_library(spark, model):
    texts = [*PROSE, *ODD, PROSE[0]]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = sentence_pieces.encode_and_decode(docs, model).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)


def test_pieces_of_random_strings_equal_the_library(model):
    with open(model, "rb") as file:
        encoder = sentence_pieces.PieceEncoder(file.read())
    signs = [" ", "  ", "\n", "▁", "a", "e", "the", "ing", "é", "日", "\x00", "\t", "<s>", "1", "23", "'", "½", "ﬁ"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.library.encode(text)
        assert encoder.decode(ids) == encoder.library.decode(ids.tolist())


def test_memory_of_parts_starts_afresh_when_full(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 40)
    with open(model, "rb") as file:
        encoder = sentence_pieces.PieceEncoder(file.read())
    for text in PROSE:
        assert encoder.encode([text])[0].tolist() == encoder.library.encode(text)
    assert len(encoder.known) < 200


def clusters_of(vectors, clusters, rounds):
    """(cluster, distance) of each (vec_id, components), by comparing all."""
    whole = np.array([np.floor(1024 * np.array(v, np.float64)) for _, v in vectors]).astype(np.int64)
    order = sorted(range(len(vectors)), key=lambda i: hashlib.sha256(f"3:{vectors[i][0]}".encode()).hexdigest())
    centroids = whole[order[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distances = ((whole[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for i in set(nearest.tolist()) if left else ():
            centroids[i] = whole[nearest == i].sum(axis=0) // (nearest == i).sum()
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("number", [3, 400])
def test_clusters_equal_brute_force(spark, number):
    random_vectors = np.random.default_rng(2)
    centres = random_vectors.normal(size=(5, 6))
    vectors = [(i, (centres[i % 5] + random_vectors.normal(size=6) * 0.4).astype(np.float32).tolist()) for i in range(number)]
    vectors += [(number, vectors[1][1]), (number + 1, vectors[1][1]), (number + 2, [0.0] * 6), (number + 3, [900.0, 0.0, 0.0, 0.0, 0.0, -900.0])]
    # Rows without a usable vector.
    unusable = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf], [3e38] * 6]
    rows = vectors + [(-i - 1, vector) for i, vector in enumerate(unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x")).repartition(3)
    found = {row["vec_id"]: row for row in centroid_clusters.cluster_vectors(table, dimensions=6).collect()}
    nearest, distances, centroids = clusters_of(vectors, 8, 10)
    assert set(found) == {i for i, _ in vectors}
    for (i, _), cluster, distance in zip(vectors, nearest, distances, strict=True):
        row = found[i]
        assert (row["cluster"], row["distance"], row["inertia"]) == (cluster, distance, distances.sum())
        assert row["cluster_inertia"] == distances[nearest == cluster].sum()
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()


def test_cells_settle_most_vectors_and_never_wrongly():
    random_vectors = np.random.default_rng(4)
    centroids = random_vectors.integers(-900, 900, (8, 16))
    vectors = centroids[random_vectors.integers(0, 8, 3000)] + random_vectors.integers(-250, 250, (3000, 16))
    edges = np.sort(np.concatenate([vectors.min(axis=0)[None], np.quantile(vectors, np.arange(1, 256) / 256, axis=0, method="lower"), vectors.max(axis=0)[None]]), axis=0).T
    cells = np.stack([np.searchsorted(own[1:-1], x) for own, x in zip(edges, vectors.T, strict=True)], axis=1)
    found = centroid_clusters.nearest_by_cells(cells, *centroid_clusters.distance_tables(edges, centroids))
    exact, _ = centroid_clusters.nearest_exactly(vectors, centroids)
    assert (found >= 0).mean() > 0.9 and (found == exact)[found >= 0].all()


def best_documents(docs, items, count=10):
    """(item_id, rank, doc_id, score) by scoring every document."""
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return Counter(re.sub("[A-Z]", lambda sign: sign[0].lower(), term) for term in found)

    held = [(i, own) for i, text in docs if (own := terms(text))]
    total, holders = sum(sum(own.values()) for _, own in held), Counter(term for _, own in held for term in own)
    rows = []
    for item, text in items:
        scores = []
        for i, own in held:
            burden = 10 + 90 * sum(own.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 8 * burden))
                for term in terms(text) if term in own
            )
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count])]
    return rows


@pytest.mark.parametrize("block", [16, 1 << 14])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", block)
    texts = [*PROSE, *ODD, *PROSE[:5] * 4, PROSE[7].upper(), "İstanbul K ẞ"]
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(WORDS, k=12))) for i in range(30)] + [(30, None), (31, ""), (32, "nowhere!"), (33, PROSE[0]), (34, "k ß İSTANBUL")]
    tables = [
        spark.createDataFrame(rows, f"{name} long, text string").withColumn("score", F.lit("x")).repartition(3)
        for rows, name in ((docs, "doc_id"), (items, "item_id"))
    ]
    assert sorted(map(tuple, lexical_search.search(*tables).collect())) == sorted(best_documents(docs, items))


def test_many_queries_are_searched_in_lots(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    docs, items = list(enumerate(PROSE)), [(i, PROSE[i][:40]) for i in range(15)]
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted(map(tuple, lexical_search.search(*tables, count=3).collect())) == sorted(best_documents(docs, items, 3))


def test_empty_tables(spark, model):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert sentence_pieces.encode_and_decode(docs, model).isEmpty()
    assert lexical_search.search(docs, some).isEmpty() and lexical_search.search(some.toDF("doc_id", "text"), items).isEmpty()
    empty = centroid_clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.isEmpty() and empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_jobs_return_digests_of_what_the_operators_give(spark, tmp_path, model):
    documents = list(enumerate([*PROSE[:9], *ODD]))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, PROSE[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    vectors = [(i, np.random.default_rng(i).normal(size=64).tolist()) for i in range(20)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in queries.pieces_and_texts(spark, str(tmp_path)).collect():
        ids = library.encode(documents[row["doc_id"]][1] or "")
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (",".join(map(str, ids)), library.decode(ids))]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *digests]
    found = {row["vec_id"]: (row["cluster"], row["distance"]) for row in queries.embedding_clusters(spark, str(tmp_path)).collect()}
    nearest, distances, _ = clusters_of(vectors, 8, 10)
    assert found == dict(enumerate(zip(nearest, distances, strict=True)))
    first = queries.documents_for_benchmark_items(spark, str(tmp_path)).orderBy("rank").first()
    assert (first["item_id"], first["rank"], first["doc_id"]) == (0, 1, 3)
