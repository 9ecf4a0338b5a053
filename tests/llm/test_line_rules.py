import re
from collections import Counter

from gristmill.llm import line_rules

# Texts made up for the test.
PROSE = " ".join(f"word{i} é{i}" for i in range(40))
TEXTS = [None, "", " \n\t", "one", "a a a a", "a b c\na b c\n\n a b c\nx", "| # $ é\v漢 字",
         PROSE, PROSE + "\n" + PROSE, "same line\n" * 60, "x\r\nx\r\ny", "b c", "a\n" + PROSE]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again,
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "h", i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, n_words int")
    rows = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain(text), text


def test_lines_shared_within_a_host_deplete_its_documents(spark):
    shared = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"w{d}x{i}" for i in range(55)) for d in range(6)]
    docs = [(d, f"{shared.upper()}!\n{own[d]}", "a") for d in range(4)]
    docs += [(4, shared, "a"), (5, shared, "b"), (6, shared, None), (7, own[5], "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in line_rules.judge(df, line_limit=4).collect()}
    assert [rows[d].n_boilerplate_words for d in range(8)] == [60, 60, 60, 60, 60, 0, 0, 0]
    assert [d for d in range(8) if not rows[d].kept] == [4]


def test_copies_of_one_text_do_not_make_it_boilerplate(spark):
    docs = spark.createDataFrame([(i, PROSE, "a") for i in range(9)], "doc_id long, text string, source string")
    assert all(r.kept for r in line_rules.judge(docs, line_limit=4).collect())


def test_lines_above_a_share_of_the_host_leave_the_text(spark):
    own = lambda d: " ".join(f"w{d}x{i}" for i in range(60))
    text = lambda d: "\n".join(["Home | About"] * (d < 30) + [own(d), "}", ""] + ["Rare line"] * (d < 12) + ["end" + str(d)])
    docs = spark.createDataFrame([(d, text(d), "a") for d in range(400)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in line_rules.judge(docs).collect()}
    assert all(rows[d].text == text(d).replace("Home | About\n", "") and rows[d].kept for d in range(400))
    assert [rows[d].n_boilerplate_words for d in (0, 29, 30)] == [3, 3, 0]


def test_one_of_many_near_copies_stays_whole(spark):
    story = "\n".join(" ".join(f"s{k}x{i}" for i in range(20)) for k in range(5))
    docs = spark.createDataFrame([(d, f"{story}\nvisit {d}", "a") for d in range(200)],
                                 "doc_id long, text string, source string")
    kept = [r for r in line_rules.judge(docs).collect() if r.kept]
    assert [(r.doc_id, r.text) for r in kept] == [(0, f"{story}\nvisit 0")]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_rules.judge(docs).count() == 0
