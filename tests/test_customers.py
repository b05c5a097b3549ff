"""Customer identities, segments and the graph step they use, against plain calculations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyspark.operators.components import connected_components
from tallyspark.plans import customers


def groups(links):
    """The smallest member of each linked node's group, by merging sets one link at a time."""
    of = {}
    for a, b in links:
        both = of.get(a, {a}) | of.get(b, {b})
        of.update(dict.fromkeys(both, both))
    return {node: min(members) for node, members in of.items()}


def test_long_chains_hubs_and_loops_become_whole_components(spark):
    order = random.Random(5).sample(range(100), 100)
    chain = list(zip(order, order[1:]))
    hub = [(200, i) for i in range(300, 400)] * 2
    loops = [(500, 501), (501, 502), (502, 500), (600, 600)]
    links = chain + hub + loops
    found = connected_components(spark.createDataFrame([*links, (700, None), (None, None)], "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {n: c for n, c in groups(links).items() if n != 600}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def identities(spark, rows):
    usage = spark.createDataFrame(rows, "mobile_no string, subscription_identifier string")
    found = customers.link_identities(usage).collect()
    assert len(found) == len({r[:2] for r in found})
    return {r[:2]: r[2] for r in found}


def test_identities_follow_chains_and_keep_equal_texts_apart(spark):
    rows = [("2", "a"), ("1", "a"), ("1", "b"), ("1", "b"), ("3", None), (None, "c"), (None, None), ("x", "y"), ("y", "z"), ("", "e")]
    found = identities(spark, rows)
    number, subscription = "mobile_no", "subscription_identifier"
    assert found == {
        (number, "1"): "1", (number, "2"): "1", (subscription, "a"): "1", (subscription, "b"): "1",
        (number, "3"): "3", (subscription, "c"): "c", (number, ""): "", (subscription, "e"): "",
        (number, "x"): "x", (subscription, "y"): "x", (number, "y"): "y", (subscription, "z"): "y",
    }
    assert identities(spark, []) == {}


def test_identities_of_the_sample_equal_merged_sets(spark, odd, sf0001):
    root = odd or sf0001
    rows = spark.read.parquet(f"{root}/app_usage_daily.parquet").select("mobile_no", "subscription_identifier").distinct().collect()
    want = groups([((0, a), (1, b)) for a, b in rows if a is not None and b is not None])
    for a, b in rows:
        for node in ((0, a), (1, b)):
            if node[1] is not None:
                want.setdefault(node, node)
    kinds = ("mobile_no", "subscription_identifier")
    found = {r[:2]: r[2] for r in customers.customer_identities(spark, root).collect()}
    assert found == {(kinds[kind], text): first[1] for (kind, text), first in want.items()}


def test_segments_hold_the_subscribers_nearest_to_their_centre(spark, sf0001):
    profiles = {r[0]: r[1] for r in customers.category_profiles(customers._kept(spark, sf0001)).collect()}
    found = dict(customers.subscriber_segments(spark, sf0001, k=5).collect())
    assert found.keys() == profiles.keys() and set(found.values()) == set(range(5))
    points, own = np.array([profiles[m] for m in found]), np.array(list(found.values()))
    assert np.allclose(points.sum(axis=1), 1)
    centres = np.array([points[own == i].mean(axis=0) for i in range(5)])
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distance.min(axis=1) < distance[np.arange(len(own)), own] - 1e-9).mean() <= 0.01
    together = {}
    for mobile_no, profile in profiles.items():
        together.setdefault(tuple(profile), set()).add(found[mobile_no])
    assert all(len(segments) == 1 for segments in together.values())


@pytest.mark.parametrize("rows,segments", [([], 0), ([("a", [1.0]), ("b", [1.0])], 1), ([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], 2)])
def test_fewer_profiles_than_segments(spark, rows, segments):
    found = customers.segment_profiles(spark.createDataFrame(rows, "mobile_no string, profile array<double>"), k=8).collect()
    assert len(found) == len(rows) and len({r.segment for r in found}) == segments


def test_recommendations_are_the_same_in_any_blocks(spark):
    draw = random.Random(3)
    uses = {f"s{i}": set(draw.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZ\u00e9\U0001f600", draw.choice((1, 2, 3, 9)))) for i in range(60)} | {"alone": {"only"}}
    users = {app: {s for s, apps in uses.items() if app in apps} for apps in uses.values() for app in apps}
    share = lambda a, b: round(1e6 * len(users[a] & users[b]) / (len(users[a]) * len(users[b])) ** 0.5)
    want = set()
    for subscriber, apps in uses.items():
        scores = sorted((-sum(share(a, b) for b in apps), a) for a in users.keys() - apps)
        want |= {(subscriber, rank, app, -score) for rank, (score, app) in enumerate(scores[:5], 1) if score}
    usage = spark.createDataFrame([(s, a) for s, apps in uses.items() for a in sorted(apps)] * 2 + [("s1", None)], "mobile_no string, category_level_3 string")
    for sizes in ((1000, 1024), (7, 4), (25, 10)):
        found = customers.recommend_apps(usage, 5, *sizes).collect()
        assert len(found) == len(want) and {(r.mobile_no, r.rank, r.app, int(r.score * 1_000_000)) for r in found} == want
    assert customers.recommend_apps(usage.limit(0)).count() == 0


def test_scores_are_not_shuffled(spark):
    # 300 subscribers and 300 apps have 90,000 scores; at most 5 for each block of apps leave a task.
    usage = spark.createDataFrame([(f"s{i}", f"a{(i * j) % 300}") for i in range(300) for j in range(1, 8)], "mobile_no string, category_level_3 string")
    plan = customers.recommend_apps(usage)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "sum(similarity" not in plan
