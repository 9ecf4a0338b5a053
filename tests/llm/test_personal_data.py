import re

from gristmill.llm import personal_data

# Addresses, numbers and keys made up for the test.
SECRET = "ab12cd34ef56ab78cd90"
TEXTS = [None, "", "é 漢 mail a.b+c@x-y.example.com, and d@e.f_g@h.i end", "no@domain @x.y a@b..c q@w.e.",
         "10.0.0.1 1.2.3.4.5.6.7.8 256.1.1.1 1.2.3 0001.02.3.255 999999999999.1.1.1",
         "card 4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 5",
         "+1 (555) 010-9999 call +44.20.7946.0000. +12 345 +1 2345 67890 12345 678",
         "7" * 30000, "x" * 50000 + "@", ("😀 call +1 (555) 010-9999\n" * 40),
         f"password={SECRET} then", "card 4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111 5"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d))))
               for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, rule, ok) in enumerate(rules)
             for m in re.finditer(rule, text or "") if ok(m.group())]
    return ",".join(x[2] for x in sorted(found))


def test_pattern_spans_equal_a_plain_version(spark):
    texts = [t for t in TEXTS if len(t or "") < 50000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, base int")
    rows = {r.doc_id: r.listed for r in personal_data.detect(docs).select(
        "doc_id", personal_data.listing(personal_data.F.col("base")).alias("listed")).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if text in texts:
            assert rows[i] == plain(text), text and text[:80]


def test_secrets_are_learnt_without_labels(spark):
    make = lambda i: f"{i * 7919:08x}{i * 104729:08x}ab1{i % 10}"
    rows = [(i, f"set password={make(i)} now") for i in range(60)]
    rows += [(100 + i, f"see chapter{i}ofthelongbook here") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: "secret" in [s.kind for s in r.spans] for r in personal_data.detect(docs).collect()}
    assert all(got[i] and not got[100 + i] for i in range(60))


def test_short_passwords_and_prefixed_keys_are_found_whole(spark):
    # Passwords and keys made up for the test.
    make = lambda i: f"c{i * 7919:08x}{i * 104729:08x}ab1{i % 10}"
    rows = [(i, f'set token = "{make(i)}" now') for i in range(60)]
    rows += [(100 + i, f"see chapter{i}ofthelongbook here, at 10:30am or: 2nd floor") for i in range(60)]
    keys = ["ghp_" + "a1B2c3D4e5" * 3, "xoxb-123456789012-abcDEF123ghi", "sk-" + "Zy9xW8vU7t" * 4,
            "pk_live_" + "q1W2e3R4t5" * 2]
    words = ["hunter2", "S3cr3t!pw#x", "correct-horse!battery", "Tr0ub4dor&3"]
    rows += [(200 + i, f"we use {key} for it") for i, key in enumerate(keys)]
    rows += [(300 + i, f"my password: {word}, as ever") for i, word in enumerate(words)]
    rows += [(400, "the author wrote 12 well-known books"), (401, "!" * 30000), (402, "a=" * 20000)]
    got = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i] for i in range(60)} == {'set token = "<secret>" now'}
    assert {got[200 + i] for i in range(4)} == {"we use <secret> for it"}
    assert {got[300 + i] for i in range(4)} == {"my password: <secret>, as ever"}
    assert all(got[i] == text for i, text in rows if 100 <= i < 200 or i in (400, 401))


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "é mail a@b.com or +1 (555) 010-9999!", "en"), (2, None, "id"), (2, "clean", None), (2, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    out = personal_data.redact(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "é mail <email> or <phone>!", "en"), *rows[1:]], key=str)
    assert personal_data.redact(docs.limit(0)).count() == 0
