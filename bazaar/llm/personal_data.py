"""Find and mask personal data in texts, and learn the labels that announce more of it.

Four kinds are found by their form: e-mail and IP addresses, card numbers and telephone
numbers.  Texts also name values by a label, as in ``contact: ...`` or ``id=...``.  Known
entities are the seeds of a graph of labels and values: a label scores by the share of its
distinct values that are known, and is learned if that is high.  Its other values then count
as known by its score for the labels not yet learned, and this is repeated so that confidence
spreads from label to label, but never back to where it came from.  Every value with a digit
that follows a learned label is then marked as well, whatever its form.

Everything is a Spark SQL expression, aggregate or join.  A null or empty text has no
spans.  Positions count code points from 0, ends exclusive.  Rows that share an id are
searched each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.columns import let, lower_ascii, stored

KINDS = ("email", "ip", "card", "phone")

# The look-behinds and possessive repeats give the matches of the plain forms in linear time.
_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL = rf"(?:\G|(?<![A-Za-z0-9._%+-])){_ADDRESS}"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: What ends a value without spaces.
_END = r""" \t-\r"',;"""
#: Digit groups joined by spaces.
_GROUPS = rf"[+(]{{0,2}}[0-9][0-9().-]*+(?![^{_END}])(?:[ \t](?=[(]?[0-9])[0-9().-]++(?![^{_END}]))++"
#: The first label sign of a word, with what stands before it in the word.
_SIGN = rf"""[^{_END}:=#]*+[:=#]++[ \t]*+["']?"""
#: A known form, digit groups, or another value with a digit after a label sign.
_LABELLED = rf"(?<![^{_END}]){_SIGN}(?:{_PHONE}|{_ADDRESS}|{_GROUPS}|(?=[^{_END}0-9]*+[0-9])[^{_END}]{{4,}}+)"
_LABEL = r"""([^ \t-\r:=#"']{1,40})["']?[ \t]?$"""

_UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

SCORING_ROUNDS = 3
#: Distinct values that a label must have, and the score that makes it a pattern.
MIN_VALUES = 3
MIN_SCORE = 0.6

SPAN = "struct<kind:string,start:long,end:long>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order, as (start, end, value, before): ``before`` is the text since the last one."""
    none = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")

    def placed(between: Column, found: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("out"))

        def step(done: Column, pair: Column) -> Column:
            first = done["at"] + F.length(pair["before"])
            end = first + F.length(pair["value"])
            match = F.struct(first.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(match)).alias("out"))

        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, b: F.struct(v.alias("value"), b.alias("before")))
        return F.aggregate(pairs, start, step, lambda done: done["out"])

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) > 0, placed(F.split(text, pattern, -1), f)).otherwise(none))
    return found


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    worth = lambda i: let(digit(i), lambda d: F.when(i % 2 == 0, doubled(d)).otherwise(d))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the four kinds, by kind and then by start."""

    def of(kind: str, pattern: str, holds: Column | None, fits) -> Column:
        found = _matches(text, pattern)
        kept = F.transform(F.filter(found, fits), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return kept if holds is None else F.when(holds, kept).otherwise(F.array().cast(f"array<{SPAN}>"))

    card = lambda m: let(_digits(m["value"]), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))
    return F.concat(
        of("email", _EMAIL, F.contains(text, F.lit("@")), lambda m: F.lit(True)),
        of("ip", _IP, None, lambda m: m["value"].rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")),
        of("card", _CARD, None, card),
        of("phone", _PHONE, F.contains(text, F.lit("+")), lambda m: F.length(_digits(m["value"])).between(8, 15)),
    )


def _labelled_values(text: Column, spans: Column) -> Column:
    """Values that follow a label: the label, the value, its place, and the kind of the seed it holds."""

    def described(m: Column) -> Column:
        value = F.regexp_extract(m["value"], rf"(?s)^{_SIGN}(.*)$", 1)
        start = m["end"] - F.length(value)
        seed = F.filter(spans, lambda s: (s["start"] < m["end"]) & (s["end"] > start))
        own = F.regexp_extract(m["value"], "^[^:=#]*+", 0)
        label = lower_ascii(F.when(own != "", own).otherwise(F.regexp_extract(m["before"], _LABEL, 1)))
        return F.struct(label.alias("label"), value.alias("value"), start.alias("start"), m["end"].alias("end"), F.get(seed, F.lit(0))["kind"].alias("seed"))

    return F.filter(F.transform(_matches(text, _LABELLED), described), lambda v: v["label"] != "")


def learned_labels(values: DataFrame) -> DataFrame:
    """Labels that announce personal data, with the kind they announce.

    ``values`` has ``label``, ``value`` and ``seed``, the kind of a known entity or null.
    """
    edges = stored(values.groupBy("label", "value").agg(F.max("seed").alias("seed")), "label-values")
    learned = edges.sparkSession.createDataFrame([], "label string, score double, kind string")
    for _ in range(SCORING_ROUNDS):
        told = edges.join(learned, "label", "left").groupBy("value").agg(F.max("seed").alias("seed"), F.max(F.struct("score", "kind")).alias("by"))
        value_score = F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("by.score", F.lit(0.0)))
        known = told.select("value", F.coalesce("seed", "by.kind").alias("kind"), value_score.alias("value_score"))
        labels = edges.select("label", "value").join(known, "value").groupBy("label")
        labels = labels.agg(F.count("*").alias("n"), F.avg("value_score").alias("score"), F.max(F.struct("value_score", "kind")).alias("best"))
        new = labels.where((F.col("n") >= MIN_VALUES) & (F.col("score") >= MIN_SCORE)).join(learned, "label", "left_anti")
        learned = stored(learned.unionByName(new.select("label", "score", F.col("best.kind").alias("kind"))), "labels")
    return learned.select("label", "kind")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """``key``, ``base`` and ``spans`` per row: spans found by form, and these with the learned ones.

    With ``keep_text`` all columns of ``docs`` are kept as well.
    """
    docs = docs.drop("base", "spans", "_values")
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    kept = docs.columns if keep_text else [key]
    found = docs.select(*(docs.columns if keep_text else (key, text)), base_spans(value).alias("base"))
    found = stored(found.select(*kept, "base", _labelled_values(value, F.col("base")).alias("_values")), "personal-data")
    values = found.select(F.col(key).alias("_key"), F.explode("_values").alias("v")).select("_key", "v.*")
    labels = values.join(learned_labels(values), "label").groupBy("_key").agg(F.collect_set(F.struct("label", "kind")).alias("_labels"))
    joined = found.join(labels, F.col(key) == F.col("_key"), "left")
    free = lambda v: v["seed"].isNull()
    kind = lambda v: F.get(F.filter("_labels", lambda p: p["label"] == v["label"]), F.lit(0))["kind"]
    more = F.transform(F.filter("_values", free), lambda v: F.struct(kind(v).alias("kind"), v["start"].alias("start"), v["end"].alias("end")))
    more = F.when(F.col("_labels").isNull(), F.array().cast(f"array<{SPAN}>")).otherwise(F.filter(more, lambda s: s["kind"].isNotNull()))
    place = lambda s: F.struct(sum((F.when(s["kind"] == k, i).otherwise(0) for i, k in enumerate(KINDS)), F.lit(0)).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    ordered = F.transform(F.array_sort(F.transform(F.concat("base", more), place)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select(*kept, "base", ordered.alias("spans"))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``<kind>``."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        out = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], before, F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, begin, step, rest)).otherwise(text)
