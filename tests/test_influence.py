"""Tests for PageRank on the retweet graph against hand-computed values and Python power iteration."""

import json
from collections import Counter

from feedpulse.operators import influence
from feedpulse.plans.engagement import author_influence
from tests import datasets, plain
from tests.support import assert_same_rows, texts


def test_single_pagerank_iteration_matches_hand_computed_ranks(spark):
    def make_retweet(tweet_id, user, author) -> str:
        original = {"user": {"id": author}}
        return json.dumps(
            {"id": tweet_id, "user": {"id": user}, "retweeted_status": original}
        )

    valid = [(1, 7, 8), (1, 7, 8), (2, 7, 8), (3, 7, 8), (4, 7, 9)]
    skipped = [(5, 9, 9), (None, 9, 8), (6, "9", 8), (7, 9, None)]
    lines = texts(spark, [make_retweet(*ids) for ids in valid + skipped], "message")
    ranked = influence.rank_authors(
        influence.build_retweet_edges(lines), rounds=1, damping=0.6
    )
    assert_same_rows(ranked, [(7, 0, 0, 0.8), (8, 1, 3, 1.25), (9, 1, 1, 0.95)])


def test_author_influence_matches_reference_power_iteration(spark, week):
    lines = [row["raw_line"] for row in datasets.read(week, "feed_lines")]
    tweets = [json.loads(line) for line in lines if plain.classify_line(line) == "kept"]
    paths = "id", "user.id", "retweeted_status.user.id"
    retweets = {
        tuple(plain.get_integer_at_path(tweet, path) for path in paths)
        for tweet in tweets
    }
    edges = Counter(ids[1:] for ids in retweets if None not in ids and ids[1] != ids[2])
    out_weights, in_weights = (
        Counter(edge[end] for edge in edges.elements()) for end in (0, 1)
    )

    ranks = dict.fromkeys(out_weights | in_weights, 1.0)
    for _ in range(20):
        contributions = Counter()
        for (user, author), weight in edges.items():
            contributions[author] += 0.85 * ranks[user] * weight / out_weights[user]
        teleport_mass = sum(
            rank * (0.15 if out_weights[user] else 1) for user, rank in ranks.items()
        )
        ranks = {
            user: contributions[user] + teleport_mass / len(ranks) for user in ranks
        }

    in_degrees = Counter(author for _, author in edges)
    assert len(ranks) > 100
    expected = [
        (user, in_degrees[user], in_weights[user], rank) for user, rank in ranks.items()
    ]
    assert_same_rows(author_influence(spark, week), expected)
