"""Visits from a feed of deliveries against a plain version, on log rows made up for the tests."""

import datetime
import random

import pytest

from gristmill.streaming import visits
from gristmill.streaming.common import run_to_end

START = datetime.datetime(2026, 3, 2, 20)
seconds = lambda n: datetime.timedelta(seconds=n)


def line(client, at, target):
    request = f"GET {target} HTTP/1.1" if target else "-"
    return f'{client} - - [{at.strftime("%d/%b/%Y:%H:%M:%S +0000")}] "{request}" 200 5 "-" "B"'


def _feed():
    pick = random.Random(2)
    feed = []
    for i in range(700):
        at = START + seconds(pick.randrange(0, 200_000, 300))
        client = pick.choice(["busy", "busy", "a", "b", "c"])
        row = (pick.choice("fg"), i // 2, line(client, at, pick.choice(["/x", "/y", f"/{i}", None])))
        for delay in pick.choice([[5], [5], [60, 14_400], [14_401], [14_400], [100, 90_000], [7000, 7000]]):
            feed.append((*row, at + seconds(delay)))
    future = START + seconds(9_000_000)
    feed += [("h", 1, line("a", future, "/future"), START + seconds(50)), ("h", 2, "broken", START)]
    return sorted(feed, key=lambda r: r[3])


def plain(feed, lateness=14_400, gap=1800):
    lines = {}
    for name, number, text, delivered in feed:
        if text == "broken":
            continue
        at = datetime.datetime.strptime(text.split("[")[1][:20], "%d/%b/%Y:%H:%M:%S")
        if delivered <= at + seconds(lateness):
            target = text.split('"')[1]
            lines[name, number, text] = (text.split()[0], at, name, number, text, target.split()[1] if " " in target else None)
    out, last = [], {}
    for client, at, *_, target in sorted(lines.values()):
        visit = last.get(client)
        if visit is None or at > visit[2] + seconds(gap):
            visit = last[client] = [client, at, at, 0, None, None]
            out.append(visit)
        visit[2], visit[3] = at, visit[3] + 1
        visit[4], visit[5] = visit[4] or target, target or visit[5]
    return sorted((v[0], "B", *v[1:]) for v in out)


@pytest.mark.parametrize("batches", [1, 5])
def test_visits_do_not_depend_on_the_batches(spark, scratch, batches):
    feed = _feed()
    size = -(-len(feed) // batches)
    for i in range(batches):
        spark.createDataFrame(feed[i * size:(i + 1) * size], visits.FEED_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/feed")
        # Each part is read by a new run that resumes from the checkpoint.
        run_to_end(visits.visit_stream(spark, f"{scratch}/feed", f"{scratch}/visits", f"{scratch}/checkpoint"))
    log = visits.VisitLog(spark, f"{scratch}/visits")
    assert sorted(map(tuple, log.closed().union(log.open()).collect()), key=lambda r: r[:3]) == plain(feed)
    # What is closed is no longer held, and what may still change is.
    now = feed[-1][3]
    assert log.open().count() and log.closed().count()
    assert all(r.ended + seconds(1800 + 14_400) >= now for r in log.open().collect())
    assert all(r.ended + seconds(1800 + 14_400) < now for r in log.closed().collect())


def test_a_replayed_or_broken_batch_counts_once(spark, scratch):
    feed = _feed()[:200]
    half = [spark.createDataFrame(part, visits.FEED_SCHEMA) for part in (feed[:100], feed[100:])]
    log = visits.VisitLog(spark, scratch)
    log.merge(half[0], 0)
    log.merge(half[0], 0)
    log.versions.claim()
    log.merge(half[1], 1)
    log.merge(half[1].where("false"), 2)
    assert sorted(map(tuple, log.closed().union(log.open()).collect()), key=lambda r: r[:3]) == plain(feed)
