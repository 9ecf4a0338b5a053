import os


def test_ingest_from_raw_files(spark, scratch):
    from gristmill.plans.access_logs import ingest_files_job
    from test_logs import LINES
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "access.log"), "w") as fh:
        fh.write("\n".join(LINES + ["", "broken line"]) + "\n")
    ingest_files_job(spark, folder, os.path.join(scratch, "typed"),
                     os.path.join(scratch, "bad"), on_error="drop")
    typed = spark.read.parquet(os.path.join(scratch, "typed"))
    assert sorted(r["line_no"] for r in typed.collect()) == [1, 2, 3, 4, 5]
    bad = {r["line_no"]: r["reason"] for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()}
    assert bad == {6: "blank", 7: "no_match"}
