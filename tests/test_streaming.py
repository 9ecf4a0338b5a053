import os

from pyspark.sql import functions as F

from gristmill.operators import text, weblogs
from gristmill.streaming import corpus_index, log_streams, upserts
from gristmill.streaming.common import run_to_end
from gristmill.streaming.merges import HourlyTable
from test_logs import LINES


def log_rows():
    rows = [("f1", i + 1, line) for i, line in enumerate(LINES)]
    rows.append(("f1", 6, "garbage"))
    return rows


def write_parts(spark, folder, parts, schema):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def gather(spark, staged, landing, names):
    """Copy staged single-file parts into the landing folder, one file per part."""
    import shutil
    for name in names:
        src = [f for f in os.listdir(f"{staged}/{name}") if f.endswith(".parquet")][0]
        shutil.copy(f"{staged}/{name}/{src}", f"{landing}/{name}.parquet")


SCHEMA = "log_file string, line_no bigint, line string"


def test_counts_survive_restart_and_late_copies(spark, scratch):
    rows = log_rows()
    # The first line is delivered again in the last part.
    parts = [rows[:2], rows[2:4], rows[4:] + [rows[0]]]
    staged, landing = f"{scratch}/staged", f"{scratch}/landing"
    os.makedirs(landing)
    write_parts(spark, staged, parts, SCHEMA)
    for key in ("request", "hour", "agent"):
        out = f"{scratch}/{key}"
        gather(spark, staged, landing, ["part0"])
        run_to_end(log_streams.count_stream(spark, landing, f"{out}/result", f"{out}/ck", key,
                                            max_files=1))
        gather(spark, staged, landing, ["part1", "part2"])
        run_to_end(log_streams.count_stream(spark, landing, f"{out}/result", f"{out}/ck", key,
                                            max_files=1))
        got = {r[0]: r[1] for r in log_streams.current_counts(spark, f"{out}/result", key).collect()}
        batch = weblogs.parse_access_log(spark.createDataFrame(rows, SCHEMA), "drop")
        build = {"request": weblogs.resource_hits, "hour": weblogs.hourly_hits,
                 "agent": weblogs.agent_hits}[key]
        assert got == {r[0]: r[1] for r in build(batch).collect()}
        # Reset the landing folder for the next key.
        landing = f"{scratch}/landing-{key}"
        os.makedirs(landing)


def test_ingest_is_exactly_once(spark, scratch):
    rows = log_rows()
    staged, landing = f"{scratch}/staged", f"{scratch}/landing"
    os.makedirs(landing)
    write_parts(spark, staged, [rows[:3], rows[3:] + rows[:2]], SCHEMA)
    for names in (["part0"], ["part1"]):
        gather(spark, staged, landing, names)
        for q in log_streams.ingest_stream(spark, landing, f"{scratch}/typed",
                                           f"{scratch}/bad", f"{scratch}/ck", max_files=1):
            run_to_end(q)
    typed = spark.read.parquet(f"{scratch}/typed")
    assert typed.count() == 5 and typed.select("log_file", "line_no").distinct().count() == 5
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["garbage"]


def test_hourly_merge_is_idempotent(spark, scratch):
    rows = log_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    table = HourlyTable(spark, f"{scratch}/hourly")
    table.merge(df.where("line_no <= 2"))
    table.merge(df.where("line_no <= 4"))
    table.merge(df)
    table.merge(df)
    got = {r[0]: r[1] for r in table.current().collect()}
    assert got == {"2013091806": 2, "2013091807": 3}


def test_incremental_index_replaces_redelivered_files(spark, scratch):
    schema = "path string, body string, modified timestamp"
    import datetime
    t0, t1 = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 2)
    parts = [[("c/a.txt", "x y y", t0), ("c/_SUCCESS", "", t0)],
             [("c/b.txt", "y", t0), ("c/empty.txt", "", t0)],
             [("c/a.txt", "x z", t1)]]
    staged, landing = f"{scratch}/staged", f"{scratch}/landing"
    os.makedirs(landing)
    write_parts(spark, staged, parts, schema)
    for names in (["part0", "part1"], ["part2"]):
        gather(spark, staged, landing, names)
        run_to_end(corpus_index.index_stream(spark, landing, f"{scratch}/index", f"{scratch}/ck",
                                             max_files=1))
    index = corpus_index.StoredIndex(spark, f"{scratch}/index")
    assert {r["term"]: (r["total"], r["doc_freq"]) for r in index.current().collect()} \
        == {"x": (1, 1), "z": (1, 1), "y": (1, 1)}
    assert index.document_count() == 3


def test_index_merge_rewrites_only_the_parts_it_touches(spark, scratch):
    schema = "path string, body string"
    index = corpus_index.StoredIndex(spark, f"{scratch}/index", parts=16)
    index.merge(spark.createDataFrame([("a", " ".join(map(str, range(200)))), ("b", "0 1")], schema))
    before = index._state()[1]
    assert set(before.values()) == {1} and len(before) == 16
    # An unfinished merge does not count, and neither does merging the same document again.
    index.versions.claim()
    for _ in range(2):
        index.merge(spark.createDataFrame([("b", "0 0 0")], schema))
    after = index._state()[1]
    assert 1 <= sum(after[p] != before[p] for p in after) <= 2
    rows = {r["term"]: [tuple(p) for p in r["postings"]] for r in index.current().collect()}
    assert len(rows) == 200 and rows["0"] == [("a", 1), ("b", 3)] and rows["1"] == [("a", 1)]
    assert index.document_count() == 2
    # A document that loses all its words takes terms and parts with it, but still counts.
    index.merge(spark.createDataFrame([("a", None)], schema))
    assert {r["term"]: r["total"] for r in index.current().collect()} == {"0": 3}
    assert index.document_count() == 2


def test_files_of_one_name_are_one_document_and_replaced_apart(spark, scratch):
    from gristmill.operators import text
    index = corpus_index.StoredIndex(spark, f"{scratch}/index", parts=4)
    schema = "path string, body string"
    first = [("a/x.txt", "one two"), ("b/x.txt", "two two"), ("b/y.txt", "one")]
    index.merge(spark.createDataFrame(first, schema))
    index.merge(spark.createDataFrame([("b/x.txt", "two three")], schema))
    files = spark.createDataFrame([first[0], ("b/x.txt", "two three"), first[2]], schema)
    whole = text.inverted_index(text.term_frequencies(text.tokenize(text.documents(files))))
    assert sorted(index.current().collect()) == sorted(whole.select(*corpus_index.INDEX_COLUMNS).collect())
    assert index.document_count() == 2


def test_upsert_keeps_newest_row(spark, scratch):
    parts = [[("1|A|x|2|p|1.00|S|c|",), ("2|B|x|3|p|2.00|S|c|",)],
             [("1|A|x|2|p|5.00|S|c|",), ("bad",)]]
    staged, landing = f"{scratch}/staged", f"{scratch}/landing"
    os.makedirs(landing)
    write_parts(spark, staged, parts, "line string")
    for names in (["part0"], ["part1"]):
        gather(spark, staged, landing, names)
        run_to_end(upserts.upsert_stream(spark, landing, f"{scratch}/log", f"{scratch}/ck",
                                         max_files=1))
    got = {r["c_custkey"]: r["c_acctbal"] for r in
           upserts.current_customers(spark, f"{scratch}/log").collect()}
    assert got == {"1": 5.0, "2": 2.0}


def test_hourly_merge_ignores_an_unfinished_version(spark, scratch):
    rows = log_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    table = HourlyTable(spark, f"{scratch}/hourly")
    table.merge(df.where("line_no <= 2"))
    # A merge that died after recording its lines but before writing its table.
    table.record(df.where("line_no > 2").select("log_file", "line_no", F.lit("2013091807").alias("hour")),
                 table.versions.claim())
    assert {r[0]: r[1] for r in table.current().collect()} == {"2013091806": 2}
    table.merge(df)
    assert {r[0]: r[1] for r in table.current().collect()} == {"2013091806": 2, "2013091807": 3}


def test_deliveries_are_forgotten_after_the_horizon(spark, scratch):
    import datetime
    day = lambda n: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)
    schema = "log_file string, line_no bigint, line string, delivered_at timestamp"
    line = ("f", 1, LINES[0])
    # Delivered at once, again a day later, and again after nine days, when it may count anew.
    parts = [[(*line, day(0)), (*line, day(0))], [(*line, day(1)), ("f", 2, LINES[0], day(1))],
             [("f", 3, "garbage", day(8))], [(*line, day(9))]]
    landing = f"{scratch}/landing"
    seen = []
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        run_to_end(log_streams.delivery_count_stream(spark, landing, f"{scratch}/counts", f"{scratch}/ck"))
        seen += [r[1] for r in log_streams.current_counts(spark, f"{scratch}/counts", "request").collect()]
    assert seen[:3] == [1, 2, 2] and seen[3] in (2, 3)


def test_label_shares_survive_restart(spark, scratch):
    from gristmill.streaming import point_streams
    schema = "point_id bigint, line string"
    spark.createDataFrame([(1, "0,0,0,0,a"), (2, "9,9,9,9,b"), (3, "99,99,99,99,c")], schema).write.parquet(f"{scratch}/train")
    for rows in ([(1, "1,1,1,1"), (2, "bad")], [(1, "1,1,1,1"), (3, "8,8,8,8"), (4, "0,0,0,1"), (5, "1,0,0,1")]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
        run_to_end(point_streams.label_share_stream(spark, f"{scratch}/train", f"{scratch}/arriving", f"{scratch}/out",
                                                    f"{scratch}/ck", k=1))
    shares = point_streams.latest_rows(spark, f"{scratch}/out/shares", ["label"], ["points", "share"])
    assert {tuple(r) for r in shares.collect()} == {("a", 3, 0.75), ("b", 1, 0.25), ("c", 0, 0.0)}
