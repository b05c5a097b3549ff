"""Customers behind the subscriber numbers: their identities, segments and recommended apps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.components import connected_components
from tallyspark.operators.filters import filter_positive
from tallyspark.operators.ranking import number_in_order, top_k_per_group
from tallyspark.plans.daily import DAILY_MEASURES
from tallyspark.sources.sinks import written
from tallyspark.sources.tables import Warehouse

#: Starting points tried until no segment is left empty.
SEGMENT_STARTS = 10
#: Subscribers and candidate apps whose scores one task adds up at a time.
SCORED_SUBSCRIBERS, SCORED_APPS = 50_000, 1024
#: Apps in use whose similarities are added up at once, within a task.
ADDED_APPS = 4096


# ----------------------------------------------------------------------------- identities
def link_identities(usage: DataFrame) -> DataFrame:
    """The customer of every subscriber number and subscription.

    A row with both links them, and chains of links of any length make one customer, named
    after the first of its numbers or, without any, after its subscription.
    """
    # The letter before each value keeps equal texts of both kinds apart and numbers first.
    number, subscription = F.concat(F.lit("m"), "mobile_no"), F.concat(F.lit("s"), "subscription_identifier")
    pairs = written(usage.select(number.alias("number"), subscription.alias("subscription")).distinct(), "identity-pairs")
    nodes = pairs.select(F.explode(F.array("number", "subscription")).alias("node")).where("node IS NOT NULL").distinct()
    found = nodes.join(connected_components(pairs), "node", "left")
    return found.select(
        F.when(F.col("node").startswith("m"), "mobile_no").otherwise("subscription_identifier").alias("identifier_type"),
        F.expr("substr(node, 2)").alias("identifier"),
        F.expr("substr(coalesce(component, node), 2)").alias("customer_id"),
    )


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and subscriptions that belong together, so that no customer counts twice."""
    return link_identities(Warehouse(spark, root).usage_daily())


# ----------------------------------------------------------------------------- segments
def _kept(spark: SparkSession, root: str) -> DataFrame:
    return filter_positive(Warehouse(spark, root).usage_daily(), list(DAILY_MEASURES.values())).where("mobile_no IS NOT NULL")


def category_profiles(usage: DataFrame) -> DataFrame:
    """Each subscriber's share of visits per top-level category, in name order: ``mobile_no, profile``."""
    visits = written(
        usage.where("category_level_1 IS NOT NULL").groupBy("mobile_no", "category_level_1").agg(F.sum("count_trans").alias("visits")),
        "category-visits",
    )
    places = written(number_in_order(visits.select("category_level_1").distinct(), "category_level_1", "place"), "category-places")
    size = places.count()
    per_category = F.map_from_entries(F.collect_list(F.struct("place", "visits")))
    profiles = visits.join(places, "category_level_1").groupBy("mobile_no").agg(per_category.alias("by_place"), F.sum("visits").alias("total"))
    share = lambda place: F.coalesce(F.try_element_at("by_place", place).cast("double"), F.lit(0.0)) / F.col("total").cast("double")
    every_place = F.sequence(F.lit(0).cast("long"), F.lit(max(size - 1, 0)).cast("long"))
    return profiles.select("mobile_no", F.transform(every_place, share).alias("profile"))


def segment_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Put subscribers with a similar profile into one of ``k`` segments: ``mobile_no, segment``.

    k-means runs on the different profiles, weighted by their subscribers, so its size follows
    the variety of profiles. With fewer than ``k`` of them there are fewer segments.
    """
    profiles = written(profiles, "profiles")
    different = written(profiles.groupBy("profile").agg(F.count("*").cast("double").alias("subscribers")), "different-profiles")
    k = min(k, different.count())
    if k < 2:
        return profiles.select("mobile_no", F.lit(0).alias("segment"))
    points = different.select(array_to_vector("profile").alias("features"), "subscribers")
    for seed in range(SEGMENT_STARTS):
        means = KMeans(k=k, seed=seed, maxIter=200, tol=1e-7, weightCol="subscribers", predictionCol="segment")
        model = means.fit(points)
        if min(model.summary.clusterSizes) > 0:
            break
    return model.transform(profiles.select("mobile_no", array_to_vector("profile").alias("features"))).select("mobile_no", "segment")


def subscriber_segments(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Subscribers grouped by their mix of app categories, for marketing."""
    return segment_profiles(category_profiles(_kept(spark, root)), k)


# ----------------------------------------------------------------------------- recommendations
def app_similarities(subscribers: DataFrame) -> DataFrame:
    """How many subscribers two apps share, against what their sizes would allow.

    ``subscribers`` holds each one's different apps in order. Returns ``app, other, similarity``
    for both orders of every pair with a common subscriber; an app beside itself has a NULL.
    """
    rest = F.expr("slice(apps, at + 1, size(apps))")
    pairs = (
        subscribers.select("apps", F.posexplode("apps").alias("at", "app"))
        .select("app", F.explode(rest).alias("other"))
        .groupBy("app", "other")
        .agg(F.count("*").cast("double").alias("shared"))
    )
    pairs = written(pairs, "app-pairs")
    users = pairs.where("app = other")
    known = pairs.join(users.select("app", F.col("shared").alias("n")), "app").join(users.select("other", F.col("shared").alias("m")), "other")
    # Never above 1, so few digits do, and Spark can add the scores up as plain integers.
    cosine = F.round(F.col("shared") / F.sqrt(F.col("n") * F.col("m")), 6).cast("decimal(8,6)")
    known = written(known.select("app", "other", F.when(F.col("app") != F.col("other"), cosine).alias("similarity")), "app-similarities")
    return known.union(known.where("app != other").select("other", "app", "similarity"))


def _best_of_block(subscribers: pa.Table, similar: pa.Table, k: int, width: int) -> pa.Table:
    """The ``k`` best unused apps of one block for each subscriber: ``mobile_no, place, score``.

    ``subscribers`` holds ``mobile_no, apps``. ``similar`` has a row for each app in use with the
    places ``others`` in the block of ``width`` apps and their ``shares`` in millionths.
    """
    block = similar["block"][0].as_py() if len(similar) else 0
    ids = np.asarray(similar["app"])
    order = np.argsort(ids)
    table = np.zeros((len(ids), width), np.int32)
    for row, others, shares in zip(range(len(ids)), similar["others"], similar["shares"]):
        table[row, np.asarray(others.values) - block * width] = np.asarray(shares.values)
    apps = subscribers["apps"].combine_chunks()
    sizes, used = np.asarray(apps.value_lengths()), np.asarray(apps.flatten())
    ends = np.cumsum(sizes)
    found = []
    first = 0
    while first < len(sizes) and len(ids):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + ADDED_APPS, side="right")))
        some, owner = used[begin : ends[last - 1]], np.repeat(np.arange(last - first), sizes[first:last])
        at = order[np.minimum(np.searchsorted(ids, some, sorter=order), len(ids) - 1)]
        known = ids[at] == some
        scores = np.zeros((last - first, width), np.int64)
        if known.any():
            owners, starts = np.unique(owner[known], return_index=True)
            scores[owners] = np.add.reduceat(table[at[known]], starts, axis=0, dtype=np.int64)
        inside = some // width == block
        scores[owner[inside], some[inside] % width] = 0
        # Of equal scores, the app that comes first is larger.
        ranked = scores * width + np.arange(width - 1, -1, -1)
        best = np.partition(ranked, max(width - k, 0), axis=1)[:, -k:]
        row, column = np.nonzero(best >= width)
        found.append((row + first, block * width + width - 1 - best[row, column] % width, best[row, column] // width))
        first = last
    rows, places, scores = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
    return pa.table({"mobile_no": subscribers["mobile_no"].take(pa.array(rows)), "place": places, "score": scores})


def recommend_apps(usage: DataFrame, k: int = 5, subscribers_at_once: int = SCORED_SUBSCRIBERS, width: int = SCORED_APPS) -> DataFrame:
    """The ``k`` unused apps most similar to those a subscriber uses: ``mobile_no, rank, app, score``.

    There is a score for each subscriber and app, far more than there is usage. So none of them
    is shuffled: a task gets some subscribers with the similarities to one block of apps, adds up
    the scores in memory and returns the best ``k`` of each subscriber.
    """
    used = written(usage.where("category_level_3 IS NOT NULL").select("mobile_no", F.col("category_level_3").alias("app")).distinct(), "used-apps")
    names = written(number_in_order(used.select("app").distinct(), "app", "place"), "app-places")
    places = F.sort_array(F.collect_list("place")).alias("apps")
    subscribers = written(used.join(names, "app").groupBy("mobile_no").agg(places), "subscriber-apps")

    part, block = F.pmod(F.xxhash64("mobile_no"), F.lit(parts := -(-subscribers.count() // subscribers_at_once) or 1)), F.floor(F.col("other") / width)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    blocks = -(-names.count() // width) or 1
    shares = F.transform("found", lambda x: (x.similarity * 1_000_000).cast("int"))
    similar = (
        app_similarities(subscribers)
        .where("similarity > 0")
        .groupBy("app", block.alias("block"))
        .agg(F.collect_list(F.struct("other", "similarity")).alias("found"))
        .select("app", "block", F.col("found.other").alias("others"), shares.alias("shares"))
    )
    left = subscribers.select("mobile_no", "apps", part.alias("part"), every(blocks).alias("block")).groupBy("part", "block")
    right = written(similar, "similar-apps").select("*", every(parts).alias("part")).groupBy("part", "block")
    scores = left.cogroup(right).applyInArrow(lambda a, b: _best_of_block(a, b, k, width), "mobile_no string, place long, score long")
    best = top_k_per_group(scores, ["mobile_no"], [F.desc("score"), F.asc("place")], k)
    return best.join(names, "place").select("mobile_no", "rank", "app", F.expr("CAST(score * 0.000001BD AS decimal(18,6))").alias("score"))


def app_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five apps for each subscriber that go best with the apps they use."""
    return recommend_apps(_kept(spark, root))


# DuckDB statement of the recommendations, with the used apps left out by an anti-join.
APP_RECOMMENDATIONS_SQL = """
WITH u AS (
  SELECT DISTINCT mobile_no, category_level_3 AS app FROM app_usage_daily
  WHERE mobile_no IS NOT NULL AND category_level_3 IS NOT NULL
    AND count_trans > 0 AND duration > 0 AND total_byte > 0 AND download_byte > 0 AND upload_byte > 0
),
n AS (SELECT app, count(*)::DOUBLE AS n FROM u GROUP BY app),
b AS (SELECT x.app AS a, y.app AS b, count(*) AS n FROM u x JOIN u y USING (mobile_no) WHERE x.app <> y.app GROUP BY ALL),
s AS (
  SELECT a, b, round(b.n / sqrt(na.n * nb.n), 6)::DECIMAL(18, 6) AS similarity
  FROM b JOIN n na ON na.app = a JOIN n nb ON nb.app = b
),
c AS (SELECT mobile_no, s.b AS app, sum(similarity) AS score FROM u JOIN s ON u.app = s.a GROUP BY ALL)
SELECT mobile_no, row_number() OVER (PARTITION BY mobile_no ORDER BY score DESC, app) AS rank, app, score
FROM c ANTI JOIN u USING (mobile_no, app) WHERE score > 0 QUALIFY rank <= 5
"""
