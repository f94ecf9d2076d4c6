"""Secrets in text: known formats by pattern, unknown ones by how random they look.

Long tokens with letters in them go through a battery of tests for
randomness, against the alphabet of their apparent encoding: uniform use of
the alphabet (chi-squared), runs of its upper and lower half, and correlation
of neighbours.  Machine-made keys pass; file names, identifiers and numbers
written in words don't.

A token is dismissed when randomness is rejected for it.  The Benjamini-
Hochberg procedure sets the limit over the whole corpus, for each class of
length on its own because short tokens are harder to reject, and for tokens
without a digit apart, most of which are names: of the tokens dismissed, only
a small known share is expected to be truly random.

Everything is DataFrame expressions.  Spans count code points, end exclusive.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from accesslens.llm import documents

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
MIN_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

# Encodings, narrowest first: a token has the first one whose characters cover it.
ENCODINGS = {
    "^[0-9a-f]+$": "0123456789abcdef",
    "^[0-9A-F]+$": "0123456789ABCDEF",
    "^[A-Z2-7]+=*$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    "^[0-9A-Za-z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "^[0-9A-Za-z_=-]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_DISMISSALS = 0.05
LONGEST_CLASS = 12
# P-values are counted in steps of a twentieth of a power of ten, down to 10^-15.
STEPS, LOWEST = 20, 300

SPAN = "STRUCT<start: INT, end: INT, token: STRING>"
# Matches placed at a time: adding to an array copies it, so long lists are built in pieces.
PIECE = 200
# Two letters or digits, one of them a letter; rulers and plain numbers have none.
NAMELIKE = "[A-Za-z].*[0-9A-Za-z]|[0-9].*[A-Za-z]"


def in_pieces(items: Column) -> Column:
    """An array cut into arrays of PIECE items."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / PIECE).cast("int")), lambda i: F.slice(items, i * PIECE + 1, F.lit(PIECE)))


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """All leftmost, non-overlapping matches as (start, end, token); `possible` is a cheap test that rules out most texts.

    The text between matches gives their places, so each regular expression
    runs twice where it matches and once where it doesn't.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    none = F.expr(f"CAST(array() AS ARRAY<{SPAN}>)")
    start = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS ARRAY<ARRAY<{SPAN}>>)").alias("pieces"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.length(item["token"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end"), item["token"].alias("token"))).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("token")), lambda p: p["token"].isNotNull())

    def add_piece(state: Column, piece: Column) -> Column:
        return F.aggregate(
            piece,
            F.struct(state["at"].alias("at"), none.alias("spans")),
            add,
            lambda s: F.struct(s["at"].alias("at"), F.array_append(state["pieces"], s["spans"]).alias("pieces")),
        )

    spans = F.flatten(F.aggregate(in_pieces(pairs), start, add_piece, lambda s: s["pieces"]))
    return F.when(possible & text.rlike(pattern), spans).otherwise(none)


def tail(z: Column) -> Column:
    """Probability of a normal value at least as far from zero as z, within 0.0002 (Bowling et al., 2009)."""
    a = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * a + 0.070566 * a * a * a))))


def randomness(token: Column) -> Column:
    """P-value of the hypothesis that a token was drawn at random from its encoding's alphabet."""
    alphabet = None
    for pattern, symbols in reversed(ENCODINGS.items()):
        alphabet = F.lit(symbols) if alphabet is None else F.when(token.rlike(pattern), F.lit(symbols)).otherwise(alphabet)

    def tests(x: Column) -> Column:
        body, symbols = x["body"], x["alphabet"]
        n, k = F.length(body).cast("double"), F.length(symbols).cast("double")
        uses = F.transform(F.split(symbols, ""), lambda c: (F.length(body) - F.length(F.replace(body, c, F.lit("")))).cast("double"))
        chi = k / n * F.aggregate(uses, F.lit(0.0), lambda a, u: a + u * u) - n
        uniform = (chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        places = F.transform(F.split(body, ""), lambda c: F.instr(symbols, c).cast("double") - (k + 1) / 2)
        upper = F.aggregate(places, F.lit(0.0), lambda a, v: a + F.when(v > 0, 1.0).otherwise(0.0))
        ahead = F.slice(places, F.lit(2), F.length(body) - 1)
        pairs = F.zip_with(F.slice(places, F.lit(1), F.length(body) - 1), ahead, lambda v, w: F.struct((v * w).alias("product"), F.when((v > 0) != (w > 0), 1.0).otherwise(0.0).alias("change")))
        runs = 1 + F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["change"])
        expected = 2 * upper * (n - upper) / n + 1
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9))
        power = F.aggregate(places, F.lit(0.0), lambda a, v: a + v * v)
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["product"]) / F.greatest(power, F.lit(1e-9)) * F.sqrt(n)
        return F.least(F.lit(1.0), 3 * F.least(tail(uniform), tail((runs - expected) / F.sqrt(spread)), tail(serial)))

    body = F.rtrim(token, F.lit("="))
    return F.element_at(F.transform(F.array(F.struct(body.alias("body"), alphabet.alias("alphabet"))), tests), 1)


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def apart_from(tokens: Column, spans: Column) -> Column:
    """The tokens that overlap none of the spans.  Tokens are in order, so each piece of them meets only the spans near it."""

    def with_near(piece: Column) -> Column:
        reach = F.struct(F.get(piece, F.lit(0))["start"].alias("start"), F.get(piece, F.size(piece) - 1)["end"].alias("end"))
        return F.struct(piece.alias("tokens"), F.filter(spans, lambda s: overlap(s, reach)).alias("near"))

    pieces = F.transform(in_pieces(tokens), with_near)
    return F.flatten(F.transform(pieces, lambda p: F.filter(p["tokens"], lambda t: ~F.exists(p["near"], lambda s: overlap(s, t)))))


def labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end")))


def dismissal_limits(candidates: DataFrame) -> dict[int, float]:
    """Per length class the p-value up to which randomness is rejected (Benjamini-Hochberg).

    Only counts per class and p-value step reach the driver: at most
    2 * LONGEST_CLASS times LOWEST rows, whatever the corpus.
    """
    step = F.least(F.lit(LOWEST), F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * STEPS)).cast("int")
    counts = candidates.groupBy("size_class", step.alias("step")).count().collect()
    limits: dict[int, float] = {}
    for size_class in {r.size_class for r in counts}:
        own = sorted((r.step, r["count"]) for r in counts if r.size_class == size_class)
        total = below = sum(n for _, n in own)
        for step_no, n in own:
            p = 10 ** (-step_no / STEPS)  # the largest p-value in this step
            if p <= FALSE_DISMISSALS * below / total:
                limits[size_class] = p
                break
            below -= n
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets per document: (doc_id, base, spans), both arrays of (start, rank, end).

    `base` has the known formats, `spans` adds random tokens that overlap none
    of them; `rank` numbers KINDS.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    separator = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))
    found = docs.select(
        "doc_id",
        matches(text, ASSIGN, separator).alias("assign"),
        matches(text, ACCESS, F.contains(text, F.lit("AKIA"))).alias("access"),
        matches(text, HEX, F.lit(True)).alias("hex"),
        F.filter(matches(text, TOKEN, F.lit(True)), lambda s: s["token"].rlike(NAMELIKE)).alias("tokens"),
    )
    assign = F.filter("assign", lambda s: F.length(F.regexp_extract(s["token"], ASSIGN, 2)) >= MIN_VALUE)
    base = F.array_sort(F.concat(labelled(assign, "assign"), labelled(F.col("access"), "access"), labelled(F.col("hex"), "hex")))
    tested = F.transform(
        "tokens",
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            (F.least(F.lit(LONGEST_CLASS), F.floor(F.log2(s["end"] - s["start"]))) + F.when(s["token"].rlike("[0-9]"), 0).otherwise(LONGEST_CLASS)).cast("int").alias("size_class"),
            randomness(s["token"]).alias("p"),
        ),
    )
    scanned = documents.stored(found.select("doc_id", base.alias("base"), tested.alias("tokens")), "secret-spans")
    limits = dismissal_limits(scanned.select(F.inline("tokens")))
    known = F.create_map(*(F.lit(x) for c in range(2 * LONGEST_CLASS + 1) for x in (c, limits.get(c, 0.0))))
    random = apart_from(F.filter("tokens", lambda t: t["p"] > known[t["size_class"]]), F.col("base"))
    return scanned.select("doc_id", "base", F.array_sort(F.concat("base", labelled(random, "random"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(documents.read(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
