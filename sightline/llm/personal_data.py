"""Finds personal data in texts: patterns propose, checksums confirm, nearby
words adjust the score.

Four kinds are always reported once their own check passes: e-mail addresses,
IPv4 addresses, payment cards (Luhn) and international phone numbers.  Two more
need enough evidence: bank account numbers (IBAN, mod 97) and shorter card
numbers, which count only if a word such as "card" stands before them.

Everything is a Spark SQL expression.  A pattern's matches and the pieces
between them give each match's place; the places are running sums over the
matches of one text and kind, so a text full of matches costs no more per
match than any other.  Only matches are shuffled, never texts.

The patterns carry look-behinds that begin a match only where a leftmost match
can begin, so that long stretches of letters or digits are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
DOMAIN = "[A-Za-z0-9-]+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    #: A character that every match holds; texts without it aren't searched.
    needs: str | None
    #: Score of a confirmed match without any context, and words that raise it.
    score: float
    context: str


def digit_run(least: int, most: int) -> str:
    """A whole run of digits with single blanks or hyphens between them."""
    return rf"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){{{least - 1},{most - 1}}}(?![ -]?[0-9])"


KINDS = [
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]+@{DOMAIN}(?:\.{DOMAIN})++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+", ".", 0.6, r"\bip\b|address|host|server"),
    Kind("card", digit_run(16, 19), None, 0.8, "card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", None, 0.7, "iban|account|bank"),
    Kind("short_card", digit_run(13, 15), None, 0.3, "card|visa|amex|credit"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.25
LEAST_SCORE = 0.5


def proposals(text: Column, number: int, kind: Kind) -> Column:
    """The matches of a kind in order, each with the piece of text before it."""
    pattern = F.lit(kind.pattern)
    pieces = F.split(text, kind.pattern, -1)
    pairs = F.arrays_zip(pieces.alias("piece"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    spans = F.transform(
        F.filter(pairs, lambda p: p["match"].isNotNull()),
        lambda p, k: F.struct(
            F.lit(number).alias("kind"), k.alias("nth"), F.length(p["piece"]).alias("gap"), F.length(p["match"]).alias("width"),
            p["match"].alias("match"), F.lower(F.right(p["piece"], F.lit(CONTEXT_CHARS))).alias("before"),
        ),
    )
    return F.when(F.contains(text, F.lit(kind.needs)), spans) if kind.needs else F.when(text.rlike("[0-9]"), spans)


def iban_remainder(match: Column) -> Column:
    """The number modulo 97, its first four characters moved to the end and
    letters read as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) >= 65
        return F.when(letter, rest * 100 + F.ascii(char) - 55).otherwise(rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), step)


def confirmed(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    name = F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), kind + 1)
    return (
        F.when(name == "ip", match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(name.isin("card", "short_card"), F.call_function("luhn_check", digits))
        .when(name == "phone", F.length(digits).between(8, 15))
        .when(name == "iban", iban_remainder(match) == 1)
        .otherwise(True)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, any more): doc_id and
    ``spans``, an array of (kind, start, end, score) ordered by kind as listed
    in ``KINDS``, then start; offsets count characters, ends are exclusive.

    A null text is empty and has no spans.  Rows may repeat, also their ids."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"], F.coalesce(docs["text"], F.lit("")).alias("text"))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,width:int,match:string,before:string>>")
    found = [F.coalesce(proposals(F.col("text"), n, kind), none) for n, kind in enumerate(KINDS)]
    spans = rows.select("row", "doc_id", F.explode_outer(F.concat(*found)).alias("s")).select("row", "doc_id", "s.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = spans.repartition("row").withColumn("end", F.sum(F.col("gap") + F.col("width")).over(so_far))
    at = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), F.col("kind") + 1)
    near = F.regexp_like("before", at([k.context for k in KINDS]))
    scored = placed.withColumn("score", at([k.score for k in KINDS]) + F.when(near, CONTEXT_BONUS).otherwise(0.0))
    counts = confirmed(F.col("kind"), F.col("match")) & ((F.col("kind") < len(BASE_KINDS)) | (F.col("score") >= LEAST_SCORE))
    span = F.struct("kind", (F.col("end") - F.col("width")).alias("start"), "end", F.least("score", F.lit(1.0)).alias("score"))
    ordered = scored.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.when(counts, span))).alias("spans"))
    named = F.transform("spans", lambda s: s.withField("kind", F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), s["kind"] + 1)))
    return ordered.select("doc_id", named.alias("spans"))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What personal data each document of the corpus holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    of_kind = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
