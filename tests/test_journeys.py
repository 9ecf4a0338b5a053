"""Visitors' ways through a site against plain versions, on log rows made up for the tests."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

from gristmill.operators import journeys, text, weblogs
from gristmill.plans import corpus

START = datetime.datetime(2026, 3, 2, 20)
PAGES = ["/a", "/b", "/c?x=1", "/user/register", "/d.css", None, "/a?y"]


def is_page(request):
    return request is not None and not request.split("?")[0].lower().endswith(".css")


def path(request):
    return request.split("?")[0]


@pytest.fixture(scope="module")
def visits():
    pick = random.Random(6)
    rows = []
    for i in range(900):
        visitor = pick.choice(["busy"] * 5 + [f"v{k}" for k in range(12)])
        at = START + datetime.timedelta(seconds=60 * pick.randrange(4000 if visitor == "busy" else 9000))
        rows.append((pick.choice("fg"), i, visitor, pick.choice("xy") if visitor == "v1" else "x", at,
                     pick.choice([200, 200, 304, 404, 500]), pick.choice(PAGES),
                     pick.choice(["-", "https://s/a?q", "https://s/b", "https://s/none", "https://other/a", "https://s"])))
    return rows


@pytest.fixture(scope="module")
def logs(spark, visits):
    return spark.createDataFrame(visits, "log_file string, line_no long, client_ip string, agent string, "
                                         "ts timestamp, status int, request string, referrer string")


def by_visitor(visits):
    out = defaultdict(list)
    for r in sorted(visits, key=lambda r: (r[4], r[0], r[1])):
        out[r[2], r[3]].append(r)
    return out


def test_page_before_error(logs, visits):
    want = {}
    for rows in by_visitor(visits).values():
        seen = (None, None)
        for r in rows:
            if r[5] >= 400:
                want[r[0], r[1]] = seen
            elif is_page(r[6]):
                seen = (path(r[6]), r[4])
    got = {(r.log_file, r.line_no): (r.page, r.page_ts) for r in journeys.page_before_error(logs).collect()}
    assert got == want


def test_page_conversion(logs, visits):
    first, goal = {}, {}
    for r in visits:
        if is_page(r[6]):
            key = path(r[6]), r[2]
            first[key] = min(r[4], first.get(key, r[4]))
            if path(r[6]) == "/user/register":
                goal[r[2]] = max(r[4], goal.get(r[2], r[4]))
    want = {}
    for page in {p for p, _ in first}:
        clients = [c for p, c in first if p == page]
        converted = sum(c in goal and goal[c] > first[page, c] for c in clients)
        want[page] = (len(clients), converted, sum(c not in goal for c in clients), converted / len(clients))
    assert {r.path: tuple(r)[1:] for r in journeys.page_conversion(logs).collect()} == want


def test_returning_clients(logs, visits):
    days = defaultdict(set)
    for r in visits:
        days[r[2]].add(r[4].date())
    counts = Counter((min(d), (x - min(d)).days) for d in days.values() for x in d)
    want = {(f.strftime("%Y%m%d"), n): (c, c / counts[f, 0]) for (f, n), c in counts.items()}
    assert {(r.first_day, r.days_later): (r.clients, r.share) for r in journeys.returning_clients(logs).collect()} == want


def test_page_importance(logs, visits):
    pages = sorted({path(r[6]) for r in visits if is_page(r[6])})
    clicks = Counter()
    for r in visits:
        if is_page(r[6]) and r[7].startswith("https://s/") and path(r[7][9:]) in pages:
            clicks[path(r[7][9:]), path(r[6])] += 1
    leaving = Counter()
    for (q, _), n in clicks.items():
        leaving[q] += n
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(300):
        idle = sum(rank[q] for q in pages if not leaving[q])
        rank = {p: 0.15 / len(pages) + 0.85 * (idle / len(pages) + sum(
            rank[q] * clicks[q, p] / leaving[q] for q in pages if clicks[q, p])) for p in pages}
    got = {r.path: r for r in journeys.page_importance(logs, "https://s").collect()}
    assert got.keys() == rank.keys()
    assert all(abs(got[p].importance - rank[p]) < 1e-9 for p in pages)
    assert {p: r.clicks_in for p, r in got.items()} == {p: sum(n for (_, x), n in clicks.items() if x == p) for p in pages}


@pytest.mark.parametrize("share", [0.001, 0.5])
def test_frequent_click_paths(logs, visits, share):
    followed, in_visit = defaultdict(set), defaultdict(set)
    groups = by_visitor(visits)
    for visitor, rows in groups.items():
        parts, last = [[]], None
        for r in rows:
            if last and (r[4] - last).total_seconds() > 1800:
                parts.append([])
            last = r[4]
            if is_page(r[6]):
                parts[-1].append(path(r[6]))
        for k, views in enumerate(parts):
            for a in range(len(views)):
                for b in range(a + 2, min(len(views), a + 14) + 1):
                    followed[tuple(views[a:b])].add(visitor)
                    in_visit[tuple(views[a:b])].add((visitor, k))
    want = {p: (len(v), len(in_visit[p])) for p, v in followed.items() if len(v) >= max(2, share * len(groups))}
    assert want and max(map(len, want)) < 13
    got = {tuple(r.path): (r.visitors, r.sessions) for r in journeys.frequent_click_paths(logs, share).collect()}
    assert got == want


def test_journeys_of_an_empty_log(logs):
    none = logs.where("false")
    for job in (journeys.page_before_error, journeys.page_conversion, journeys.returning_clients,
                journeys.page_importance, journeys.frequent_click_paths):
        assert job(none).count() == 0


def test_phrases_are_found_from_the_stored_positions(spark, scratch):
    files = [("c/x/one", "ka ka ka lo"), ("c/y/one", "lo\tka\n lo"), ("c/x/two", "ka, lo ka Lo"), ("c/x/_SUCCESS", "ka lo"),
             ("c/x/three", ""), ("c/x/four", "a ka lo b ka lo ka")]
    df = spark.createDataFrame(files, "path string, body string")
    corpus.write_positions(text.term_positions(df), f"{scratch}/index")
    got = {tuple(r) for r in corpus.phrase_matches(spark, f"{scratch}/index",
                                                   ["ka lo", "ka  lo", "ka ka", "ka lo", " ", "lo", "zz"]).collect()}
    one = {("one", 2, 2), ("four", 2, 2)}
    assert got == {(p, *r) for p in ("ka lo", "ka  lo") for r in one} | {
        ("ka ka", "one", 2, 1), ("lo", "one", 3, 1), ("lo", "two", 1, 2), ("lo", "four", 2, 3)}


def test_steps_are_shuffled_once_to_count_their_visitors(logs, monkeypatch):
    plans, stage = [], journeys.stage_shared

    def seen(df, name):
        if name == "frequent-paths":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)
    monkeypatch.setattr(journeys, "stage_shared", seen)
    journeys.frequent_click_paths(logs)
    # By path and visitor, and then the counts by path.
    assert plans and {p.count("Exchange hashpartitioning") for p in plans} == {2}
