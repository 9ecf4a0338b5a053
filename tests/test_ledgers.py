import pytest
from gristmill.operators.ranking import max_rows_per_group, top_rank_per_group

# Customer and order lines made up for the test.
CUSTOMERS = [
    "1|Customer#1|addr|2|555-0101|100.50|BUILDING|note|",
    "2|Customer#2|addr|10|555-0102|-20.25|MACHINERY|note|",
    '3|Customer#3|"addr|2|555-0103|0.25|BUILDING|note|',
    "4|Customer#4|addr|10|555-0104|70.00",
    "5|Customer#5|addr|07|555-0105|1.5e3|BUILDING|note|",
    "6|Customer#6|addr|7|555-0106|1.00|BUILDING|note|",
    "7|Customer#7|addr||555-0107|2.00|||",
    "8|Customer#8|addr|7|555-0108|n/a|BUILDING|note|",
    "9|Customer#9|addr|7",
    "",
]
ORDERS = [
    "1|7|O|10.00|1996-01-02|1-URGENT|Clerk#1|9|note|",
    "2|7|O|10.00|1996-01-02|1-URGENT|Clerk#1|10|note|",
    "3|8|F|10.00|1996-01-03|1-URGENT|Clerk#2|10|note|",
    "3|8|F|10.00|1996-01-03|1-URGENT|Clerk#2|10|note|",
    "4|8|F|10.00|1996-01-03|2-HIGH|Clerk#2|-1|note|",
    "5|9|P|10.00|1996-01-04|2-HIGH|Clerk#3|-4|note|",
    "6|9|P|10.00|1996-01-04||Clerk#3|0|note|",
    "7#2|9|P|x|1996-02-30|2-HIGH |Clerk#3|3",
    "8|9|P|1.0|1996-01-04|3-MEDIUM|Clerk#3|2147483648|note|",
    "9|9|P|1.0|1996-01-04|3-MEDIUM|Clerk#3|-2147483648|note|",
    "10|9|P|1.0|1996-01-04|3-MEDIUM|Clerk#3|x|note|",
    "11|9|P|1.0|1996-01-04",
]


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_maxima_against_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 5) if rng.random() > 0.4 else 0}", rng.randint(-3, 3), i)
            for i in range(3000)]
    rows += [(None, 5, -1), (None, 5, -2), ("g1", None, -3)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(9)
    best = {}
    for g, v, _ in rows:
        if v is not None:
            best[g] = max(best.get(g, v), v)
    expected = [(g, v, i) for g, v, i in rows if v is not None and v == best[g]]
    key = lambda r: (r[0] or "", r[1], r[2])
    assert sorted((tuple(r) for r in max_rows_per_group(df, "g", "v").collect()), key=key) == \
        sorted(expected, key=key)
    assert sorted((tuple(r) for r in top_rank_per_group(df, "g", "v", salt_buckets=4).collect()),
                  key=key) == sorted(expected, key=key)
