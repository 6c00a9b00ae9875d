"""Nearest vectors against brute force, and replies found through quotes."""

import numpy as np

from medallion.llm.nearest_neighbours import LOT, nearest
from medallion.llm.quotations import link_quotations


def test_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((2 * LOT, 12))
    odd = [(10**6, None), (10**6 + 1, [0.0] * 12), (10**6 + 2, [float("nan")] * 12), (10**6 + 3, [1.0, None]), (None, [1.0] * 12)]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 200 = 0")).collect()
    hits = 0
    for query in range(0, len(vectors), 200):
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        own = sorted((row for row in found if row["query_id"] == query), key=lambda row: row["rank"])
        assert [row["rank"] for row in own] == list(range(1, 11))
        assert np.allclose([row["score"] for row in own], [gaps[row["vec_id"]] for row in own])
        hits += len({row["vec_id"] for row in own} & set(np.argsort(gaps)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(vectors) / 200


def test_isolated_vectors_find_their_neighbours(spark):
    vectors = np.random.default_rng(4).standard_normal((2 * LOT, 12))
    vectors[:2] = [[1000.0] * 12, [-1000.0] * 12]
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id < 2 or vec_id = 500")).collect()
    assert len(found) == 30
    for query in range(2):
        gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        own = sorted((row["rank"], row["vec_id"]) for row in found if row["query_id"] == query)
        assert [i for _, i in own] == np.argsort(gaps)[:10].tolist()


def test_repeated_and_deeper_quotes_find_their_message(spark):
    # Made up for the test.
    messages = [
        (1, 1, "user", "Bread is best cut cold.\nThanks!"), (1, 4, "user", "Which knife?"), (1, 7, "user", "> Which knife?\nThanks!"),
        (1, 8, "assistant", "> Thanks!\nWelcome."), (1, 9, "user", "> Bread is best cut cold.\n> Thanks!\nTrue."),
        (1, 10, "user", ">> Which knife?\n> Edited since.\nThe long one."), (1, 11, "user", "> Thanks!\nSure.\n> Welcome.\nBye."),
    ]
    found = link_quotations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    links = {row["turn"]: (row["reply_to"], row["thread"]) for row in found}
    assert links == {1: (None, 1), 4: (None, 4), 7: (4, 4), 8: (7, 4), 9: (1, 1), 10: (4, 4), 11: (8, 4)}


def test_replies_follow_quotes(spark):
    # Made up for the test.
    messages = [
        (1, 0, "user", "How do I cut bread?"), (1, 1, "user", "And cheese?"),
        (1, 2, "assistant", "> how do I cut  bread\nWith a knife."), (1, 3, "user", ">> How do I cut bread?\n> With a knife.\nThanks!"),
        (1, 4, "assistant", "> never said\nWhat?"), (2, 0, None, None), (None, 1, "user", "> With a knife."),
    ]
    found = link_quotations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(messages)
    links = {(row["conv_id"], row["turn"]): (row["reply_to"], row["thread"], row["message"]) for row in found}
    assert links[1, 3] == (2, 0, "Thanks!") and links[1, 2] == (0, 0, "With a knife.")
    assert links[1, 4] == (None, 4, "What?") and links[2, 0] == (None, 0, "")
