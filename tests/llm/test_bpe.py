import pyarrow as pa
from tokenizers import Tokenizer

from gristmill.llm import bpe

# Texts made up for the test.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n\n b\t c", "It's  the  end.\n\nNew",
         "x<|endoftext|> y", "naïve Ünï 漢字 　 wide", "tab\t\tx \n", "a\u0085 b\x1c c", "é" * 50,
         "word " * 3000, "the same text", "the same text", "emoji 😀 1234 don't!!", "nul \0 in  it",
         "def f(x):\n    if x:\n        return  x  # twice\n\n\tend ", "  two  spaces \u3000 each  ", "a \u200b b\xa0 c"]


def test_ids_and_texts_equal_the_tokenizers_own(spark):
    content = bpe.vocabulary()
    own = Tokenizer.from_str(content)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string").repartition(3)
    rows = {r.doc_id: r for r in bpe.round_trip(docs, content).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == b"".join(x.to_bytes(4, "little") for x in ids)
        assert rows[i].text == own.decode(ids, skip_special_tokens=False)


def test_ids_that_are_not_utf8_decode_as_the_tokenizer_does(spark):
    content = bpe.vocabulary()
    own = Tokenizer.from_str(content)
    ids = own.encode("漢字", add_special_tokens=False).ids[:1] + [50256, 5]
    packed = bytearray(b"".join(x.to_bytes(4, "little") for x in ids))
    df = spark.createDataFrame([(1, packed), (2, None)], "doc_id long, ids binary")
    texts = {r.doc_id: r.text for r in bpe.decode(df, content).collect()}
    assert texts == {1: own.decode(ids, skip_special_tokens=False), 2: ""}


def test_indented_texts_share_their_words():
    table = bpe.open_table(bpe.vocabulary())
    bpe.encode_block(pa.array(["    the  red\n    house"] * 2 + ["a  red\n    house by the  red  house"]), table)
    assert sorted(table.known) == ["\n    house", "    the", "  house", "  red", " by", " the", "a"]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.round_trip(docs, bpe.vocabulary()).count() == 0
