"""Journeys, level shifts, overlap, title search and recommendations against plain
Python over the decoded visits."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import duck
from tallystream.operators import history, recommend
from tallystream.operators import journeys as operators
from tallystream.plans import journeys, models
from tallystream.plans.inputs import visit_rows
from tallystream.plans.reference_sql import with_visits
from tallystream.sources.storage import staged


@pytest.fixture(scope="module")
def visits(sf001):
    return duck(sf001).sql(with_visits("SELECT id_user, id_video, visit_date, broker_time FROM visits")).fetchall()


def _sessions(visits, left_out=()):
    """Videos of each session with their times, in order."""
    by_user = defaultdict(list)
    for user, video, when, _ in visits:
        if user is not None and when is not None and user not in left_out:
            by_user[user].append((when, video is not None, video))
    out = []
    for seen in by_user.values():
        last = None
        for when, known, video in sorted(seen, key=lambda v: (v[0], v[1], v[2] or 0)):
            if last is None or when - last > dt.timedelta(minutes=30):
                out.append([])
            last = when
            if known:
                out[-1].append(video)
    return out


def test_next_video_rank_solves_the_equations(spark, sf001, visits):
    sessions = _sessions(visits)
    videos = sorted({v for s in sessions for v in s})
    place = {v: i for i, v in enumerate(videos)}
    steps = np.zeros((len(videos), len(videos)))
    for s in sessions:
        for a, b in itertools.pairwise(s):
            steps[place[a], place[b]] += a != b
    leaving = steps.sum(axis=1, keepdims=True)
    follow = np.where(leaving > 0, steps / np.maximum(leaving, 1), 1 / len(videos))
    score = np.linalg.solve(np.eye(len(videos)) - 0.85 * follow.T, np.full(len(videos), 0.15 / len(videos)))
    found = {r.id_video: r.score for r in journeys.next_video_rank(spark, sf001).collect()}
    assert sorted(found) == videos and sum(found.values()) == pytest.approx(1)
    assert [found[v] for v in videos] == pytest.approx(score.tolist(), rel=1e-8)


def test_next_video_rank_takes_few_rounds(spark, monkeypatch):
    """Sessions of made-up viewers who pick videos at random."""
    stored = []
    monkeypatch.setattr(operators, "staged", lambda df, name: stored.append(name) or staged(df, name))
    walks = np.random.default_rng(1).integers(20, size=(40, 15)).tolist()
    start = dt.datetime(2026, 3, 2)
    rows = [(u, v, start + dt.timedelta(minutes=i)) for u, walk in enumerate(walks) for i, v in enumerate(walk)]
    found = {r.id_video: r.score for r in operators.next_video_rank(spark.createDataFrame(rows, "id_user bigint, id_video bigint, visit_date timestamp")).collect()}
    follow = np.zeros((20, 20))
    for a, b in (pair for walk in walks for pair in itertools.pairwise(walk)):
        follow[a, b] += a != b
    follow /= follow.sum(axis=1, keepdims=True)
    score = np.linalg.solve(np.eye(20) - 0.85 * follow.T, np.full(20, 0.15 / 20))
    assert [found[v] for v in range(20)] == pytest.approx(score.tolist(), rel=1e-9)
    assert stored.count("video-scores") <= 33


def test_watch_sequences_count_sessions(spark, sf001, visits):
    hours = Counter((u, t.replace(minute=0, second=0, microsecond=0)) for u, _, t, _ in visits if u is not None and t is not None)
    lists = [list(dict.fromkeys(s)) for s in _sessions(visits, {u for (u, _), n in hours.items() if n > 60})]
    n = sum(bool(s) for s in lists)
    least = max(5, n / 10_000)
    pairs = Counter(p for s in lists for p in itertools.combinations(s, 2))
    found = {tuple(r.videos): r.sessions for r in journeys.watch_sequences(spark, sf001).collect()}
    assert {p: c for p, c in found.items() if len(p) == 2} == {p: c for p, c in pairs.items() if c >= least}
    for pattern, count in found.items():
        inside = [s for s in lists if (it := iter(s)) and all(v in it for v in pattern)]
        assert len(inside) == count >= least


def test_level_shifts_are_the_cheapest_division(spark, sf001):
    def cost(runs):
        return sum(-2 * sum(r) * math.log(sum(r) / len(r)) if sum(r) else 0 for r in runs) + 12 * (len(runs) - 1)

    rng = np.random.default_rng(3)
    for views in ([0] * 12, [5] * 12, [0] * 6 + [20] * 6, [9, 9, 9, 1, 1, 1, 1, 30, 30, 30, 30, 30], *rng.poisson([2] * 5 + [15] * 7, (6, 12)).tolist()):
        divisions = [
            (round(cost([views[a:b] for a, b in itertools.pairwise((0, *cuts, 12))]), 6), len(cuts), cuts)
            for n in range(5) for cuts in itertools.combinations(range(1, 12), n)
        ]
        days = np.flatnonzero(views)
        found = history._shifts(days, np.array(views)[days], 12, 12.0)
        assert tuple(f[0] for f in found) == min(divisions)[2], views
    rows = journeys.view_level_shifts(spark, sf001).collect()
    assert all(r.level_before != r.level_after for r in rows)


def test_level_shifts_of_many_videos_equal_those_of_each(spark, monkeypatch):
    """Made-up visits: unknown videos and dates count nowhere, and batches end within videos."""
    rng = np.random.default_rng(5)
    start = dt.datetime(2026, 3, 1, 12)
    daily = {video: rng.poisson([1] * 5 + [9 * (video % 3)] * 7) for video in range(1, 30)}
    rows = [(v, start + dt.timedelta(days=d), start) for v, views in daily.items() for d, n in enumerate(views) for _ in range(n)]
    rows += [(None, start, start + dt.timedelta(days=11)), (1, None, start), (2, start - dt.timedelta(days=1), start), (3, start + dt.timedelta(days=12), start)]
    visits = spark.createDataFrame(rows, "id_video bigint, visit_date timestamp, broker_time timestamp")
    expected = []
    for video, views in daily.items():
        days = np.flatnonzero(views)
        expected += [(video, start.date() + dt.timedelta(days=f[0]), *f[1:3]) for f in history._shifts(days, views[days], 12, 12.0)]
    monkeypatch.setattr(history, "DAYS_AT_ONCE", 40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        shifts = history.level_shifts(visits)
        found = sorted(map(tuple, shifts.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected and len(found) > 10
    plan = shifts._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroups" not in plan  # no call per video
    assert history.level_shifts(visits.limit(0)).collect() == []


def test_level_shifts_read_the_visits_once(spark, sf001):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    visits = visit_rows(spark, sf001)
    history.level_shifts(visits.mapInPandas(counted, visits.schema)).collect()
    assert read.value == visits.count()


def test_overlap_is_exact_for_small_audiences(spark, sf001, visits):
    category = {v: c.strip().upper() for v, c in duck(sf001).sql("SELECT id_video, category FROM video").fetchall()}
    viewers = defaultdict(set)
    for user, video, *_ in visits:
        if user is not None and video in category:
            viewers[category[video]].add(user)
    found = {(r.category_a, r.category_b): (r.shared, r.only_a, r.only_b) for r in journeys.audience_overlap(spark, sf001).collect()}
    pairs = itertools.combinations(sorted(viewers), 2)
    assert found == {(a, b): (len(viewers[a] & viewers[b]), len(viewers[a] - viewers[b]), len(viewers[b] - viewers[a])) for a, b in pairs}


def _words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return kept.lower().split()


def test_title_scores_equal_a_direct_computation(spark, sf001):
    titles = duck(sf001).sql("SELECT id_video, title FROM video").fetchall()
    words = {v: _words(t) for v, t in titles}
    usual = sum(map(len, words.values())) / len(words)
    common = Counter(w for ws in words.values() for w in ws).most_common(3)
    searches = (*journeys.SEARCHES, " ".join(w for w, _ in common).upper(), "no-such-word-here")
    expected = []
    for search in searches:
        scores = []
        for video, title in titles:
            score = 0.0
            for w in set(_words(search)):
                held, times = sum(w in ws for ws in words.values()), words[video].count(w)
                if times:
                    rarity = math.log(1 + (len(titles) - held + 0.5) / (held + 0.5))
                    score += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(words[video]) / usual))
            if score:
                scores.append((-round(score, 6), video, title))
        expected += [(search, rank, video, title, pytest.approx(-score)) for rank, (score, video, title) in enumerate(sorted(scores)[:10], 1)]
    found = journeys.video_title_search(spark, sf001, searches).collect()
    assert sorted(map(tuple, found)) == sorted(expected, key=lambda r: r[:2])


def test_recommendations_are_new_and_no_worse_than_the_most_visited(spark, sf001, tmp_path):
    rows = models.recommend_videos_per_visitor(spark, sf001, str(tmp_path / "model")).collect()
    con = duck(sf001)
    people = {u for (u,) in con.sql("SELECT id_user FROM visitors").fetchall()}
    videos = {v for (v,) in con.sql("SELECT id_video FROM video").fetchall()}
    past = defaultdict(set)
    for user, video in con.sql(with_visits("SELECT DISTINCT id_user, id_video FROM visits WHERE visit_date < TIMESTAMP '2026-03-23'")).fetchall():
        past[user].add(video)
    lists = defaultdict(dict)
    for r in rows:
        lists[r.id_user][r.rank] = r.id_video
    for user in people:
        unwatched = videos - past[user]
        assert sorted(lists[user]) == list(range(1, min(10, len(unwatched)) + 1))
        assert len(set(lists[user].values()) & unwatched) == len(lists[user])
    assert set(lists) == people
    report = spark.read.parquet(str(tmp_path / "model" / "heldout_report")).first()
    assert report.hits >= report.most_visited_hits


def test_best_fitting_videos_equal_a_direct_computation(spark):
    draw = np.random.default_rng(1)
    people, videos = draw.normal(size=(30, 4)), draw.normal(size=(70, 4)) * draw.random((70, 1))
    found = recommend.highest_scores(_factors(spark, people), _factors(spark, videos), 5, block=8).collect()
    best = np.argsort(-people @ videos.T, axis=1)[:, :5]
    assert {(r.person, r["rank"]): r.place for r in found} == {(p, n + 1): v for p, row in enumerate(best.tolist()) for n, v in enumerate(row)}


def test_videos_that_cannot_fit_are_not_scored(spark):
    draw = np.random.default_rng(2)
    people, videos = 0.2 + draw.random((30, 2)), 0.2 + draw.random((16, 2))
    short = [[0.001] * 3] * 16  # one factor too many: scoring any of them would fail
    found = recommend.highest_scores(_factors(spark, people), _factors(spark, [*videos, *short]), 5, block=8).collect()
    best = np.argsort(-people @ videos.T, axis=1)[:, :5]
    assert {(r.person, r["rank"]): r.place for r in found} == {(p, n + 1): v for p, row in enumerate(best.tolist()) for n, v in enumerate(row)}


def _factors(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id int, features array<float>")
