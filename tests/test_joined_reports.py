"""Orders per nation, traffic surges and the stored index."""

from gristmill.operators import weblogs
from gristmill.plans import corpus
from pyspark.sql import functions as F


def test_surges_are_measured_against_the_other_days(spark):
    counts = {"2026-03-02 10": 2, "2026-03-03 10": 3, "2026-03-04 10": 2, "2026-03-02 11": 5, "2026-03-03 12": 1,
              "2026-03-04 12": 1}
    rows = [(f"{hour}:30:00",) for hour, n in counts.items() for _ in range(n)]
    logs = spark.createDataFrame(rows, "t string").select(F.to_timestamp("t").alias("ts"))
    got = {r.hour: (r["count"], r.usual, r.ratio) for r in weblogs.traffic_surge_hours(logs).collect()}
    assert got == {"2026030310": (3, 2.0, 1.5), "2026030312": (1, 0.5, 2.0), "2026030412": (1, 0.5, 2.0)}
    assert weblogs.traffic_surge_hours(logs.where("ts < '2026-03-03'")).count() == 0


def test_a_lookup_reads_only_the_folders_of_its_terms(spark, scratch):
    tf = spark.createDataFrame([(t, d, 1) for t in ("a", "b/=c", "é", "", "d") for d in ("x", "y")],
                               "term string, doc string, tf long")
    corpus.write_postings(tf, f"{scratch}/index")
    found = corpus.find_postings(spark, f"{scratch}/index", ["b/=c", ""])
    assert sorted(map(tuple, found.collect())) == [("", "x", 1), ("", "y", 1), ("b/=c", "x", 1), ("b/=c", "y", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "part" in plan.split("PartitionFilters: [")[1].split("]")[0]
