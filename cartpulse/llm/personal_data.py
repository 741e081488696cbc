"""Personal data in running text: proposed by patterns, confirmed by checksums, weighed by context.

Every step is a column expression. A pattern's matches and the gaps between them
come from two built-in functions over the same regular expression, and the lengths
of both add up to the code-point offsets of each match.

The patterns never give back what they have taken (possessive quantifiers) and
start only where a match can start, so very long tokens cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.common import table, text_or_empty


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """The check that payment card numbers pass: every second digit from the right counts double."""
    number = F.reverse(digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(number, i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """The check of account numbers: country and check digits moved last, letters as 10 to 35, remainder 1."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def octets(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def digit_count(low: int, high: int):
    return lambda value: F.length(digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` is its confidence without any context."""

    name: str
    pattern: str
    valid: object
    score: float
    context: str
    always: bool = True  # reported whatever its score


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", octets, 0.6, "address|host|login|from|server|client"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", lambda v: digit_count(14, 19)(v) & luhn(v), 0.8,
         "card|credit|debit|visa|pay|expir"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", digit_count(10, 15), 0.7, "phone|tel|call|mobile|fax|whatsapp"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97, 0.8, "iban|account|bank|transfer", False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(?:000|666|9)"), 0.3,
         "ssn|social security|tax|insurance|national id", False),
]
BASE = ["email", "ip", "card", "phone"]
#: Characters before a match in which context words count, what one adds, and the score that a weak kind needs.
NEARBY, CONTEXT_WEIGHT, LEAST_SCORE = 40, 0.3, 0.5
#: What may stand between the members of a list, which share the context of the first: no words but a conjunction.
BETWEEN = r"^[^\p{L}\p{N}]*+(?:(?:and|or|und|oder|et|ou|y|o)(?![\p{L}\p{N}])[^\p{L}\p{N}]*+)?$"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string,score:double>"


def matches(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of one kind, left to right.

    Context is sought in the text before a match, earlier matches included.
    """
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"))
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, part: Column) -> Column:
        gap, value = part["gap"], part["value"]
        start = acc["at"] + F.length(gap)
        end = start + F.coalesce(F.length(value), F.lit(0))
        before = F.right(F.concat(acc["before"], F.right(gap, F.lit(NEARBY))), F.lit(NEARBY))
        listed = acc["near"] & (F.length(gap) <= NEARBY) & F.lower(gap).rlike(BETWEEN)
        near = listed | F.lower(before).rlike(kind.context)
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, CONTEXT_WEIGHT).otherwise(0.0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), value.alias("value"), score.alias("score"))
        good = value.isNotNull() & F.when(value.isNotNull(), kind.valid(value)).otherwise(False)
        if not kind.always:
            good = good & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.right(F.concat(before, F.coalesce(value, F.lit(""))), F.lit(NEARBY)).alias("before"),
                        near.alias("near"), F.when(good, F.concat(acc["found"], F.array(span))).otherwise(
                            acc["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("near"), nothing.alias("found"))
    found = F.aggregate(parts, start, step, lambda acc: acc["found"])
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``personal_data``: spans sorted by start, then kind.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``value`` and
    ``score``. Null and empty texts have no spans. Repeated rows are each reported.
    """
    text = text_or_empty(text_col)
    by_kind = docs.withColumns({f"__{k.name}": matches(text, k, i) for i, k in enumerate(KINDS)})
    spans = F.array_sort(F.concat(*[F.col(f"__{k.name}") for k in KINDS]))
    return by_kind.withColumn("personal_data", spans).drop(*[f"__{k.name}" for k in KINDS])


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans give way to the one that starts first.
    """
    text = text_or_empty(text_col)

    def step(acc: Column, span: Column) -> Column:
        written = F.concat(acc["out"], F.substr(text, acc["at"] + 1, span["start"] - acc["at"]),
                           F.lit("<"), span["kind"], F.lit(">"))
        return F.when(span["start"] >= acc["at"], F.struct(span["end"].alias("at"), written.alias("out"))).otherwise(acc)

    clean = F.aggregate("personal_data", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))
    return (find_personal_data(docs, text_col)
            .withColumn(text_col, F.when(F.size("personal_data") > 0, clean).otherwise(F.col(text_col))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts by kind."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE))
    return found.select(
        "doc_id", *[F.size(of_kind(spans, k)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"),
        F.transform(spans, lambda s: F.round(s["score"], 3)).alias("scores"))
