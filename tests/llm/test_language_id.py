import random
import string

from pyspark.sql import functions as F

from gristmill.llm import language_id

# Sentences made up for the test.
EN = "the house and the garden are where the children play with their friends every day "
DE = "das haus und der garten sind wo die kinder jeden tag mit ihren freunden spielen "


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_text_wins_over_a_wrong_declaration_and_priors_settle_short_texts(spark):
    rows = [(i, EN * 4, "en", "a.uk") for i in range(30)]
    rows += [(100 + i, DE * 4, "DE-at", "b.de") for i in range(30)]
    rows += [(200, DE * 9, "en", "a.uk"), (201, "ok", None, "b.de"), (202, "ok", None, "a.uk"),
             (203, None, "en", "a.uk"), (204, "", None, None), (205, "12 34 !!", "en", None),
             (206, "漢字仮名交じり文" * 20, None, "a.uk"), (207, EN * 3000, None, None)]
    got = {r.doc_id: r for r in language_id.identify(_docs(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == "en" and got[100 + i].language == "de" for i in range(30))
    assert [got[i].language for i in (200, 201, 202, 207)] == ["de", "de", "en", "en"]
    assert [i for i in got if not got[i].kept] == [203, 204, 205]
    assert got[206].language is None


def test_rare_and_undeclared_languages_are_kept_and_noise_is_not(spark):
    russian = "дети играют в саду каждый день вместе со своими друзьями и читают книги у дома "
    greek = "τα παιδιά παίζουν στον κήπο κάθε μέρα μαζί με τους φίλους τους "
    finnish = "lapset leikkivät puutarhassa joka päivä ystäviensä kanssa ja lukevat kirjoja talon luona "
    pick = random.Random(1)
    noise = lambda: " ".join("".join(pick.choices(string.ascii_lowercase, k=7)) for _ in range(60))
    rows = [(i, EN * 2, "en", "a.uk") for i in range(3000)]
    rows += [(4000 + i, russian * 3, "ru", "c.ru") for i in range(4)] + [(4004, russian, None, None)]
    rows += [(5000, greek * 3, None, "a.uk"), (5001, finnish * 3, None, "a.uk")]
    rows += [(6000, noise(), "en", "a.uk"), (6001, noise(), None, None), (6002, noise(), "zz", None),
             (6003, "😀 😀 " * 40, None, None)]
    got = {r.doc_id: r for r in language_id.identify(_docs(spark, rows)).where("doc_id >= 4000").collect()}
    assert [got[i].language for i in range(4000, 4005)] == ["ru"] * 5
    assert got[5000].language is None
    assert [i for i in sorted(got) if not got[i].kept] == [6000, 6001, 6002, 6003]


def test_tables_without_rows_or_declarations(spark):
    assert language_id.identify(_docs(spark, [])).count() == 0
    rows = language_id.identify(_docs(spark, [(1, "text", None, None), (2, None, None, None)]))
    assert {r.doc_id: r.kept for r in rows.collect()} == {1: True, 2: False}


def test_noise_goes_and_the_other_texts_of_its_id_stay(spark):
    rows = [(1, EN, "en", "a"), (1, "12 34", "en", "a"), (None, EN, "en", None), (None, None, "en", None),
            (2, EN, "en", "a"), (2, EN, "en", "a")]
    kept = language_id.without_noise(_docs(spark, rows))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[i] for i in (0, 2, 4, 5)], key=str)


def test_a_column_may_have_any_name(spark):
    docs = _docs(spark, [(1, EN, "en", "a"), (2, "12 34", "en", "a")]).withColumn("_rejected", F.lit(5))
    assert [(r.doc_id, r._rejected) for r in language_id.without_noise(docs).collect()] == [(1, 5)]
