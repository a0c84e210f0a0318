"""Jobs without reference SQL, checked against plain-Python versions or
against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import python_decoder as ref
from tallystream.operators import activity, coview, forecast, ranking, sampling, sketches, upkeep
from tallystream.plans import analytics
from tallystream.sources.storage import SnapshotTable


def _decoded(path):
    rows = duckdb.sql(
        f"select distinct topic_partition, topic_offset, payload from '{path}/visit_messages.parquet'"
    ).fetchall()
    return [(p, o, pl) for p, o, pl in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_and_report_match_python(spark, data_dir, folder):
    tables = str(data_dir / folder)
    records = _decoded(tables)
    expected = {(p, o): (ref.reason(pl), ref.payload_text(pl)) for p, o, pl in records}
    got = {(r.topic_partition, r.topic_offset): (r.reason, r.payload_text) for r in analytics.quarantine_bad_messages(spark, tables).collect()}
    assert got == {k: v for k, v in expected.items() if v[0] != "ok"}
    report = Counter()
    for (p, _), (reason, _) in expected.items():
        report[(p, reason)] += 1
    got_report = {(r.topic_partition, r.reason): r.records for r in analytics.message_quality_report(spark, tables).collect()}
    assert got_report == dict(report)


def _visits(tables):
    return {(p, o): ref.decode(pl) for p, o, pl in _decoded(tables)}


@pytest.fixture(scope="module")
def small_visits(data_dir):
    return _visits(str(data_dir / "sf0.001"))


def test_approx_unique_viewers_within_bound(spark, sf001, small_visits):
    exact = defaultdict(set)
    views = Counter()
    for (uid, vid, _, _, _) in small_visits.values():
        if vid is not None:
            views[vid] += 1
            if uid is not None:
                exact[vid].add(uid)
    got = {r.id_video: (r.views, r.viewers_est) for r in analytics.approx_unique_viewers_per_video(spark, sf001).collect()}
    assert set(got) == set(views)
    for vid, (v, est) in got.items():
        n = len(exact[vid])
        assert v == views[vid]
        if n <= 1:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_daily_quantiles_rank_condition(spark, sf001, small_visits):
    per_day = defaultdict(Counter)
    for (_, vid, _, _, ts) in small_visits.values():
        if vid is not None and ts is not None:
            per_day[ts.date()][vid] += 1
    got = analytics.approx_daily_views_quantiles(spark, sf001).collect()
    assert len(got) == len(per_day)
    for r in got:
        values = sorted(per_day[r.day].values())
        n = len(values)
        assert r.videos == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_heavy_hitters_conditions(spark, sf001, small_visits):
    counts = Counter(v[1] for v in small_visits.values() if v[1] is not None)
    total = sum(counts.values())
    got = {r.id_video: r.views_est for r in analytics.approx_top_videos(spark, sf001).collect()}
    assert len(got) <= 100
    for vid, c in counts.items():
        if c > 0.01 * total:
            assert vid in got
    for vid, est in got.items():
        assert counts[vid] <= est <= counts[vid] + 0.001 * total


def test_heavy_hitters_among_more_videos_than_a_sketch_tracks(spark):
    views = spark.range(26_000).select(F.when(F.col("id") < 6_000, F.col("id") % 3).otherwise(F.col("id")).alias("id_video"))
    got = {r.id_video: r.views_est for r in sketches.heavy_hitters(views, 10, 768).collect()}
    assert all(2_000 <= got[v] <= 2_000 + 26_000 * 3.5 / 768 for v in range(3))


def test_sampled_share_within_bound(spark, data_dir):
    # The bound is statistical: it needs a sample of a few thousand visits,
    # which the 1-in-100 sample of the sf0.1 tables holds.
    tables = str(data_dir / "sf0.1")
    got = analytics.sampled_category_share(spark, tables).collect()
    exact = {r.category: r.views for r in analytics.views_per_category_language(spark, tables).groupBy("category").agg(F.sum("views").alias("views")).collect()}
    total = sum(exact.values())
    assert abs(sum(r.share_est for r in got) - 1) < 1e-9
    for r in got:
        s = exact[r.category] / total
        assert abs(r.share_est - s) <= 0.01 + 0.1 * s


def test_sample_is_repeatable_under_any_partitioning(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/visit_messages.parquet")
    a = analytics.sampled_category_share(spark, sf001).collect()
    from tallystream.functions.hashing import in_sample

    picked = lambda df: sorted(tuple(r) for r in df.where(in_sample(100, F.col("topic_partition"), F.col("topic_offset"))).select("topic_partition", "topic_offset").collect())
    assert picked(messages) == picked(messages.repartition(7))
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in analytics.sampled_category_share(spark, sf001).collect())


def _python_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    # a chain, a star, a separate pair and a long path that needs many rounds
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (10, 12), (10, 13), (20, 21)] + [(100 + i, 101 + i) for i in range(30)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in coview.connected_components(df).collect()}
    assert got == _python_components(edges)


def test_long_chain_whose_ids_rise_to_its_middle(spark):
    chain = [*range(1, 600, 2), *range(600, 0, -2)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    got = {r.node: r.component for r in coview.connected_components(edges).collect()}
    assert got == dict.fromkeys(chain, 1)


def test_coview_pairs_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    """Made-up visits with missing values, a video watched twice and a crawler."""
    day = dt.datetime(2026, 3, 1, 12)
    rng = random.Random(4)
    rows = [(user, video, day + dt.timedelta(days=d)) for user in range(20) for d in range(2) for video in rng.sample(range(30), 1 + user)]
    rows += [(1, 500, day), (1, 500, day), (2, 500, day), (None, 1, day), (3, None, day), (3, 1, None)]
    rows += [(99, video, day + dt.timedelta(days=d)) for video in range(101) for d in range(2)]
    seen = defaultdict(set)
    for user, video, when in rows:
        if None not in (user, video, when):
            seen[user, when].add(video)
    lists = [sorted(videos) for videos in seen.values() if len(videos) <= 100]
    expected = Counter(pair for videos in lists for pair in itertools.combinations(videos, 2))
    monkeypatch.setattr(coview, "PAIRS_PER_TASK", 250)
    pairs = coview.coview_pairs(spark.createDataFrame(rows, "id_user bigint, id_video bigint, visit_date timestamp"))
    assert {(r.video_a, r.video_b): r.baskets for r in pairs.collect()} == {p: n for p, n in expected.items() if n > 1}
    assert len(pairs.inputFiles()) == 1 + expected.total() // 250  # one of each task
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_related_videos_sort_each_direction_of_the_pairs_apart(spark):
    pairs = spark.createDataFrame([(1, 2, 5), (1, 3, 5), (1, 4, 9), (2, 3, 2)], "video_a bigint, video_b bigint, baskets bigint").coalesce(1)
    found = coview.related(pairs, k=2)
    expected = [(1, 1, 4, 9), (1, 2, 2, 5), (2, 1, 1, 5), (2, 2, 3, 2), (3, 1, 1, 5), (3, 2, 2, 2), (4, 1, 1, 9)]
    assert sorted(map(tuple, found.collect())) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "Generate" not in plan
    assert coview.related(pairs.limit(0)).collect() == []


def test_coview_related_and_clusters_match_python(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    pairs = {(r.video_a, r.video_b): r.baskets for r in analytics.video_coview_pairs(spark, tables).collect()}
    rel = analytics.related_videos(spark, tables).collect()
    by_video = defaultdict(list)
    for (a, b), n in pairs.items():
        by_video[a].append((-n, b))
        by_video[b].append((-n, a))
    expected = sorted((v, i + 1, o, -n) for v, lst in by_video.items() for i, (n, o) in enumerate(sorted(lst)[:5]))
    assert sorted(tuple(r) for r in rel) == expected
    strong = [(a, b) for (a, b), n in pairs.items() if n >= 5]
    comp = _python_components(strong)
    sizes = Counter(comp.values())
    got = sorted(tuple(r) for r in analytics.coview_video_clusters(spark, tables).collect())
    assert got == sorted((v, c, sizes[c]) for v, c in comp.items())


def test_global_numbering_and_running_sum(spark):
    data = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(data, "g int, v int").repartition(5)
    numbered = ranking.global_row_number(df, [F.col("v"), F.col("g")], "n")
    got = sorted((r.n, r.v, r.g) for r in numbered.collect())
    assert [n for n, _, _ in got] == list(range(1, 501))
    assert [(v, g) for _, v, g in got] == sorted((v, g) for g, v in data)
    summed = ranking.global_running_sum(spark.createDataFrame([(i, i) for i in range(1, 301)], "k int, w int"), [F.col("k")], "w", "hi")
    assert all(r.hi == r.k * (r.k + 1) // 2 for r in summed.collect())
    pos = ranking.position_in_group(df.distinct(), ["g"], ["v"], "p")
    for g in range(7):
        vs = sorted(r.v for r in pos.where(F.col("g") == g).collect())
        assert sorted(r.p for r in pos.where(F.col("g") == g).collect()) == list(range(len(vs)))


def test_overlapping_ranges_of_a_batch_count_records_once(spark):
    when = dt.datetime(2026, 3, 2)
    messages = spark.createDataFrame([(0, k, when) for k in range(20)], "topic_partition int, topic_offset bigint, broker_time timestamp")
    ranges = [(1, 0, 0, 10, when), (1, 0, 5, 15, when), (1, 0, 6, 8, when), (2, 0, 15, 15, when), (3, 0, 15, 20, when)]
    batches = spark.createDataFrame(ranges, "id_batch bigint, topic_partition int, start_offset bigint, end_offset bigint, committed_at timestamp")
    assert {r.id_batch: r.records for r in upkeep.ingest_lag(messages, batches).collect()} == {1: 15, 2: 0, 3: 5}


def test_running_sum_over_many_rows(spark):
    """Ranges of very different sizes: a third of the rows share one value."""
    many = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) as k", "id", "id % 5 as w")
    summed = ranking.global_running_sum(many, [F.col("k"), F.col("id")], "w", "total")
    in_order = summed.withColumn("before", F.lag("total", 1, 0).over(Window.orderBy("k", "id")))
    assert in_order.where("total <> before + w").count() == 0
    assert summed.agg(F.max("total")).first()[0] == 600_000


def test_draws_do_not_depend_on_partitioning(spark, sf001):
    visitors = spark.read.parquet(f"{sf001}/visitors.parquet")
    a = sorted(tuple(r) for r in sampling.uniform_with_replacement(visitors, "id_user", 1000).collect())
    b = sorted(tuple(r) for r in sampling.uniform_with_replacement(visitors.repartition(9), "id_user", 1000).collect())
    assert a == b and len(a) == 1000 and [d for d, _ in a] == list(range(1000))
    weights = spark.createDataFrame([(1, 5), (2, 0), (3, 1), (7, 94)], "k bigint, w bigint")
    draws = sampling.weighted_draws(weights, "k", "w", 2000, buckets=8).collect()
    assert len(draws) == 2000
    share = Counter(r.k for r in draws)
    assert 2 not in share and share[7] > share[1] > share[3]


def test_random_match_keeps_rows_without_candidates(spark):
    rows = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None)], "id_user bigint, grp int")
    cands = spark.createDataFrame([(10, 100), (10, 101), (10, 102)], "grp int, item bigint")
    got = {r.id_user: r.item for r in sampling.random_match(rows, "id_user", "grp", cands, "item").collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1] in (100, 101, 102) and got[3] is None and got[4] is None


def test_weekly_forecast_matches_python(spark):
    last = dt.date(2026, 3, 28)
    daily = [(1, last - dt.timedelta(days=d), d + 1) for d in range(0, 40, 3)] + [(2, last - dt.timedelta(days=1), 8), (3, last - dt.timedelta(days=50), 4)]
    df = spark.createDataFrame(daily, "id_video bigint, day date, views bigint")
    got = {(r.id_video, r.day): r.views_forecast for r in forecast.weekly_forecast(df, F.lit(last)).collect()}
    recent = [(v, d, n) for v, d, n in daily if (last - d).days < 28]
    totals = Counter()
    for _, day, n in recent:
        totals[day] += n
    average = sum(totals.values()) / len(totals)
    expected = {}
    for ahead in range(1, 8):
        day = last + dt.timedelta(days=ahead)
        same = [n for d, n in totals.items() if d.weekday() == day.weekday()]
        factor = sum(same) / len(same) / average if same else 1
        for video, age in ((1, 28), (2, 2), (3, 28)):
            expected[video, day] = factor * sum(n for v, _, n in recent if v == video) / age
    assert got == pytest.approx(expected)


def test_forecast_is_no_worse_than_repeating_a_week(spark, data_dir, tmp_path):
    from tallystream.plans import models

    weeks = models.daily_views_forecast(spark, str(data_dir / "sf0.01"), str(tmp_path / "report"))
    assert weeks.groupBy("id_video").count().where("count <> 7").isEmpty()
    report = SnapshotTable(spark, str(tmp_path / "report")).read().first()
    assert report.forecast_error <= report.repeated_week_error


def test_category_model_beats_majority_on_heldout(spark, data_dir, tmp_path):
    from tallystream.plans import models

    tables = str(data_dir / "sf0.01")
    out = str(tmp_path / "model")
    preds = models.category_preference_model(spark, tables, out)
    visitors = spark.read.parquet(f"{tables}/visitors.parquet").count()
    assert preds.count() == visitors and preds.where(F.col("predicted_category").isNull()).count() == 0
    report = SnapshotTable(spark, f"{out}/heldout_report").read().first()
    assert report.model_accuracy >= report.baseline_accuracy


def test_sliding_windows_count_before_they_spread(spark):
    minutes = [-31, -30, 0, 1, 1, 9, 10, 25, 26, 59, 300]
    visits = spark.createDataFrame([(v, m) for v in (1, 2) for m in minutes[v - 1 :]], "id_video bigint, m int")
    dated = visits.select("id_video", F.expr("timestamp_seconds(m * 60)").alias("visit_date"))
    found = activity.sliding_window_views(dated, 30, 10)
    expected = Counter((r.id_video, r.m // 10 * 10 - back) for r in visits.collect() for back in (0, 10, 20))
    rows = found.select("id_video", (F.unix_seconds("window_start") / 60).cast("int"), "views").collect()
    assert len(rows) == len(expected) and {(v, m): n for v, m, n in rows} == expected
    # Copying each visit into its windows first would multiply what a task has to hold.
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
