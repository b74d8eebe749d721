"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions find the spans of each kind; digit counts, value ranges, the
Luhn sum of card numbers and the mod-97 remainder of bank accounts reject what
only looks alike; words near a span raise its score. Spans of kinds that have no
checksum (social security numbers) count only with such a word nearby. All of it
is built-in column functions.

The patterns give the matches of the plain forms in the comments. They start at
the beginnings of runs only and never give characters back, so their time grows
with the text and not with the square of its longest run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import table, text_or_empty

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ of 13 to 19 digits
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # two letters, two check digits, groups of letters and digits
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A text without this character has no span of the kind.
NEEDED = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Score of a confirmed span, the rise for a context word, and the least score of a reported span.
CONFIRMED = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
CONTEXT_RISE = 0.3
LEAST_SCORE = 0.6
#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_WORDS = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|login",
    "card": "card|credit|visa|payment",
    "phone": "phone|tel|mobile|fax|call",
    "iban": "iban|account|bank|transfer",
    "ssn": "ssn|social security|tax id",
}

_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
_NO_SPANS = "cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn sum."""
    backwards = F.split(F.reverse(digits), "")
    added = F.transform(
        backwards,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(added, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether a bank account number leaves remainder 1 (letters count as 10 to 35)."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z")
    if kind == "card":
        return luhn_valid(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97_valid(value)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed and scored spans of one kind, by position in code points."""
    pattern = PATTERNS[kind]
    # Texts between matches and the matches themselves alternate, so their lengths add up to positions.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def step(done: Column, part: Column) -> Column:
        start = done["position"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("position"), F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("position"), none.alias("found")), step, lambda done: done["found"])

    def scored(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.concat_ws(" ", F.substring(text, first + 1, span["start"] - first), F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
        rise = F.when(F.lower(near).rlike(rf"\b(?:{CONTEXT_WORDS[kind]})"), CONTEXT_RISE).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.least(F.lit(1.0), F.lit(CONFIRMED[kind]) + rise).alias("score"))

    spans = F.transform(F.filter(found, lambda span: _confirmed(kind, span["value"])), scored)
    present = F.contains(text, F.lit(NEEDED[kind])) & text.rlike(pattern) if kind in NEEDED else text.rlike(pattern)
    return F.when(present, F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)).otherwise(F.expr(_NO_SPANS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``personal_data``: spans (kind, start, end, score), by kind and then start.

    Positions count code points, the end is exclusive. Null and empty texts have
    no spans. A column of that name in ``docs`` is replaced.
    """
    return docs.withColumn("personal_data", F.concat(*(_spans(text_or_empty(), kind) for kind in PATTERNS)))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans give one mark."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["position"]
        gap = F.substring(text, done["position"] + 1, span["start"] - done["position"])
        return F.struct(
            F.greatest(done["position"], span["end"]).alias("position"),
            F.when(fresh, F.concat(done["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(done["text"]).alias("text"),
        )

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["position"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("position"), F.lit("").alias("text"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every whole text of ``documents``."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
