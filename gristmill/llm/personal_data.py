"""Personal data in texts: patterns, and secrets learnt from labelers that nobody graded.

Four kinds are found by pattern and checked by rule: e-mail addresses, IP addresses, payment
cards (Luhn's check digit) and telephone numbers. Secrets such as access keys and passwords have
no fixed form. Every long run of key characters that mixes letters and digits is a candidate, and so
is a shorter one, with any punctuation inside, after a word that announces a secret or after an
assignment. Four labelers vote on each: two patterns (a known key prefix, a hexadecimal string), a gazetteer of words that
announce a secret, and the punctuation of an assignment before it. Expectation-maximisation over
the counts of the 16 vote patterns estimates how far each labeler can be trusted. The resulting
probabilities label the candidates, and a naive Bayes classifier of their form, trained on those
labels, decides together with the votes. A known key prefix settles it alone.

All scanning is done by SQL functions, each pattern once per text and only in texts that hold
one of its characters. The driver sees one row for each vote pattern and form.

Rows: nulls and empty texts hold nothing; repeated rows are searched each; columns other than
the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]

#: Words that announce a secret, and what may stand between them and it.
ANNOUNCED = r"(?i:passw|pwd|secret|token|api.?key|credential|auth(?!ors?\b))[^\n]{0,12}"
#: A value of four characters or more, up to a space or quote and without the sentence's punctuation. It
#: has a letter, and a digit or punctuation inside, and is not itself a name that gets a value.
_VALUE = (r"(?<=[\s=:\"'])(?=[A-Za-z]*+[^\sA-Za-z\"'<>])(?![A-Za-z_.-]++[=:])"
          r"(?:(?<=[=:]\s{0,3}[\"']?)|(?<=" + ANNOUNCED + r"))"
          r"(?=[^\s\"'<>]{0,127}[A-Za-z])"
          r"(?=[^\s\"'<>]{0,127}(?:[0-9]|[\p{Punct}&&[^\"'<>]][A-Za-z0-9]))"
          r"[^\s\"'<>]{4,}(?<![.,;:)\]}])")
_KEY = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"

# Possessive quantifiers and look-behinds keep the matches and spare the retries, which take
# quadratic time in long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": f"{_VALUE}|{_KEY}",
}
#: A text without this has no match.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+", "secret": None}

LABELERS = {
    "prefix": r"^(?:A[KS]IA[A-Z0-9]{16}|AIza[A-Za-z0-9_-]{16}|gh[opusr]_[A-Za-z0-9]{16}|github_pat_|xox[a-z]-[0-9]"
              r"|[prs]k[_-].*[A-Za-z0-9]{16})",
    "hexadecimal": r"^(?:[0-9a-f]+|[0-9A-F]+)$",
    "gazetteer": ANNOUNCED + "$",
    "assignment": r"[=:]\s*[\"']?$",
}
#: Characters before a candidate that the context labelers read.
CONTEXT = 32


class SecretModel(NamedTuple):
    """Log-odds of a secret: to begin with, for each vote pattern, and for each form."""
    votes: dict[int, float]
    forms: dict[int, float]


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _cut(kind: str) -> tuple[Column, Column]:
    """The matches of a kind, and the pieces of text before, between and after them."""
    pattern = F.lit(PATTERNS[kind])
    likely = F.col("has_digit") if kind not in ("email", "secret") else F.lit(True)
    if HINTS[kind]:
        likely = likely & F.contains(F.col("text"), F.lit(HINTS[kind]))
    found = F.when(likely, F.regexp_extract_all("text", pattern, F.lit(0)))
    found = F.coalesce(found, F.array().cast("array<string>"))
    return found, F.when(F.size(f"{kind}_found") > 0, F.split("text", PATTERNS[kind], -1))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass Luhn's check: every second from the right counts double."""
    digits = F.filter(F.split(F.reverse(_digits(match)), ""), lambda c: c != "")
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1))
    return F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        small = lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _spans(kind: str) -> Column:
    """The matches as an array of (kind, start, end, match, before), in code points."""
    # Pieces outnumber matches by one, the text after the last match.
    step = F.zip_with(f"{kind}_found", F.slice(f"{kind}_pieces", F.lit(1), F.size(f"{kind}_found")),
                      lambda match, before: F.struct(match.alias("match"), before.alias("before")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<kind:string,start:int,end:int,match:string,before:string>>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
            x["match"].alias("match"), F.right(x["before"], F.lit(CONTEXT)).alias("before"))).alias("out"))

    return F.when(F.size(f"{kind}_found") > 0, F.aggregate(step, empty, add)["out"]).otherwise(empty["out"])


def _votes(span: Column) -> Column:
    """The labelers' votes on a candidate as the bits of one number."""
    reads = {"prefix": "match", "hexadecimal": "match", "gazetteer": "before", "assignment": "before"}
    total = F.lit(0)
    for bit, (name, pattern) in enumerate(LABELERS.items()):
        total = total + span[reads[name]].rlike(pattern).cast("int") * (1 << bit)
    return total


def _form(match: Column) -> Column:
    """The form of a candidate as a number: its length, share of digits, and letter cases."""
    length = F.length(match)
    digits = F.length(_digits(match))
    return (F.least(F.floor(length / 8), F.lit(7)) * 64
            + F.least(F.floor(digits * 8 / length), F.lit(7)) * 8
            + match.rlike("[a-z]").cast("int") * 2 + match.rlike("[A-Z]").cast("int")).cast("int")


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: the checked pattern spans (``base``) and the candidates for secrets, each with
    its votes and form."""
    df = docs.select(F.col(id_col).alias("id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    df = df.withColumn("has_digit", _has_digit(F.col("text")))
    kinds = list(PATTERNS)
    df = df.withColumns({f"{k}_found": _cut(k)[0] for k in kinds})
    df = df.withColumns({f"{k}_pieces": _cut(k)[1] for k in kinds})
    checked = lambda kind: F.filter(_spans(kind), lambda s: _valid(kind, s["match"]))
    base = F.concat(*map(checked, KINDS))
    return df.select("id", F.transform(base, lambda s: F.struct(s["kind"], s["start"], s["end"]))
                     .alias("base"),
                     F.transform(_spans("secret"), lambda s: F.struct(
                         s["start"], s["end"], _votes(s).alias("votes"), _form(s["match"]).alias("form")))
                     .alias("candidates"))


def estimate(patterns: dict[int, float], rounds: int = 200) -> dict[int, float]:
    """The probability of a secret for each vote pattern, from how often each pattern occurs.

    Expectation-maximisation for labelers that err independently. It starts from the belief
    that most votes are right.
    """
    bits = range(len(LABELERS))
    prior, right, wrong = 0.5, [0.7] * len(LABELERS), [0.1] * len(LABELERS)
    belief: dict[int, float] = {}
    for _ in range(rounds):
        for votes in patterns:
            yes, no = math.log(prior), math.log(1 - prior)
            for b in bits:
                cast = votes >> b & 1
                yes += math.log(right[b] if cast else 1 - right[b])
                no += math.log(wrong[b] if cast else 1 - wrong[b])
            belief[votes] = 1 / (1 + math.exp(min(700, no - yes)))
        total = sum(patterns.values())
        positive = sum(n * belief[v] for v, n in patterns.items())
        prior = (positive + 1) / (total + 2)
        for b in bits:
            cast = {v: n for v, n in patterns.items() if v >> b & 1}
            right[b] = (sum(n * belief[v] for v, n in cast.items()) + 1.4) / (positive + 2)
            wrong[b] = (sum(n * (1 - belief[v]) for v, n in cast.items()) + 0.2) / (total - positive + 2)
    return belief


def train(found: DataFrame) -> SecretModel:
    """Fit the labelers' reliabilities and the classifier of forms on all candidates."""
    # At most 16 vote patterns times 512 forms.
    rows = (found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.form")
            .agg(F.count("*").alias("n")).collect())
    patterns: dict[int, float] = {}
    for r in rows:
        patterns[r.votes] = patterns.get(r.votes, 0) + r.n
    belief = estimate(patterns) if patterns else {}
    total = sum(patterns.values()) + 2
    positive = sum(n * belief[v] for v, n in patterns.items()) + 1
    yes: dict[int, float] = {}
    no: dict[int, float] = {}
    for r in rows:
        yes[r.form] = yes.get(r.form, 0) + r.n * belief[r.votes]
        no[r.form] = no.get(r.form, 0) + r.n * (1 - belief[r.votes])
    odds = lambda p: math.log(max(p, 1e-9) / max(1 - p, 1e-9))
    forms = {f: math.log((yes[f] + 0.5) / positive) - math.log((no[f] + 0.5) / (total - positive))
             for f in yes}
    return SecretModel({v: odds(p) for v, p in belief.items()}, forms)


def _lookup(values: dict[int, float], key: Column) -> Column:
    if not values:
        return F.lit(0.0)
    size = max(values) + 1
    return F.coalesce(F.get(F.array(*[F.lit(values.get(i, 0.0)) for i in range(size)]), key), F.lit(0.0))


def secrets(model: SecretModel, candidates: str = "candidates") -> Column:
    """The candidates that the classifier takes for secrets, as (kind, start, end)."""
    prefix = 1 << list(LABELERS).index("prefix")
    sure = lambda c: ((c["votes"].bitwiseAND(prefix) > 0)
                      | (_lookup(model.votes, c["votes"]) + _lookup(model.forms, c["form"]) > 0))
    return F.transform(F.filter(candidates, sure), lambda c: F.struct(
        F.lit("secret").alias("kind"), c["start"], c["end"]))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of the kinds."""
    order = F.array(*[F.lit(k) for k in [*KINDS, "secret"]])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of each text: columns (id, base, spans), arrays of (kind, start, end)."""
    found = staged(find(docs, id_col, text_col), "personal-data")
    model = train(found)
    return found.select(F.col("id").alias(id_col), "base",
                        F.concat("base", secrets(model)).alias("spans"))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every span replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the kind of the first.
    """
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), text_col)
    # Written with the rows, so that each text is searched once.
    found = staged(find(marked, "_row", text_col), "personal-data")
    model = train(found)
    spans = F.array_sort(F.transform(F.concat("base", secrets(model)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    text = F.col("id")[text_col]

    def add(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, F.concat(
            done["out"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))))
            .otherwise(done["out"]).alias("out"))

    whole = F.aggregate("spans", state, add, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    clean = F.when(F.size("spans") > 0, whole).otherwise(text)
    return (found.withColumn("spans", spans).withColumn("clean", clean)
            .select(*[(F.col("clean") if c == text_col else F.col("id")[c]).alias(c)
                      for c in docs.columns]))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of each kind it holds, and where all of them lie."""
    found = detect(spark.read.parquet(table_path(root, "documents")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listing(F.col("base")), 256).alias("base_sha256"),
                        listing(F.col("spans")).alias("spans"))
