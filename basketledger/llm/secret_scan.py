"""Secrets in texts: known patterns, and long tokens that pass a battery of randomness tests.

The battery infers the encoding of a token (hexadecimal, base 32, letters, letters and digits, or
base 64) and tests whether its characters are spread evenly over that alphabet (chi-squared),
whether they switch between its halves as often as chance would (runs), and whether neighbours are
unrelated (serial correlation). Random keys pass all three; ordinary text fails the more surely
the longer it is.

A token must also be unlikely as ordinary text. How ordinary text goes on from one character to the
next is learnt from the corpus; the chance of a token under it, over its chance as a random key, is a
p-value whatever the token's length. The limit on it keeps the expected share of false findings
below ``FALSE_SHARE`` (Benjamini-Hochberg over all long tokens).

Everything is a Spark column expression; no Python runs on the executors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketledger.llm import spans as sp
from basketledger.llm.scratch import Scratch

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]

TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[a-z]+$", LOWER),
    (r"^[A-Za-z]+$", UPPER + LOWER),
    (r"^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    (r"", UPPER + LOWER + DIGITS + "+/-_="),
]
CHARACTERS = ENCODINGS[-1][1]
LEAST_RANDOM = 0.001
FALSE_SHARE = 0.05


def known_secrets(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys, and long hexadecimal strings."""
    assign = F.filter(
        sp.find(text, "assign", ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6
    )
    access = F.filter(sp.find(text, "access", ACCESS), lambda s: F.length(s["value"]) >= 20)
    return F.concat(assign, access, sp.find(text, "hex", HEX))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about one part in ten thousand."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """P-value of the battery: low for ordinary text, even between 0 and 1 for random keys."""
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS])
    return sp.let(alphabet, lambda letters: _battery(token, letters))


def _battery(token: Column, letters: Column) -> Column:
    n, kinds = F.length(token), F.length(letters)
    counts = F.transform(F.split(letters, ""), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    df = kinds - 1
    chi = (kinds * squares / n - n) / df
    uneven = (F.pow(chi, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))

    values = F.transform(F.split(token, ""), lambda c: F.instr(letters, c).cast("double"))

    def runs(high: Column) -> Column:
        def z(up: Column) -> Column:
            turns = F.aggregate(
                F.zip_with(F.slice(high, 1, n - 1), F.slice(high, 2, n - 1), lambda a, b: (a != b).cast("int")),
                F.lit(0),
                lambda total, x: total + x,
            )
            pairs = 2.0 * up * (n - up)
            spread = pairs * (pairs - n) / (n * n * (n - 1.0))
            return F.when(spread > 0, (turns - pairs / n) / F.sqrt(spread)).otherwise(99.0)

        return sp.let(F.aggregate(high, F.lit(0), lambda total, x: total + x.cast("int")), z)

    def correlation(v: Column) -> Column:
        def z(mean: Column) -> Column:
            off = F.transform(v, lambda x: x - mean)
            return sp.let(off, lambda d: F.sqrt(n) * _dot(F.slice(d, 1, n - 1), F.slice(d, 2, n - 1)) / _dot(d, d))

        return sp.let(F.aggregate(v, F.lit(0.0), lambda total, x: total + x) / n, z)

    halves = F.transform(values, lambda x: x > kinds / 2)
    related = sp.let(values, correlation)
    chances = F.least(
        _tail(uneven), 2 * _tail(F.abs(sp.let(halves, runs))), 2 * _tail(F.abs(F.coalesce(related, F.lit(99.0))))
    )
    return F.least(F.lit(1.0), 3 * chances)


def _dot(a: Column, b: Column) -> Column:
    total = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda t, x: t + x)
    return F.when(total != 0, total)


class OrdinaryText(NamedTuple):
    """Log-chances of each character after each other one, comma-joined, and the highest log p-value of a secret."""

    steps: str
    limit: float


def _pairs(token: Column) -> Column:
    """For each character after the first, the place of it and the one before in a table of all pairs."""
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(CHARACTERS), c))
    pair = lambda a, b: (a - 1) * len(CHARACTERS) + b - 1
    return sp.let(places, lambda v: F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), pair))


def log_p_value(token: Column, steps: str) -> Column:
    """Log of a bound on the chance that ordinary text looks as much like a random key as ``token``."""
    table = F.split(F.lit(steps), ",").cast("array<double>")
    usual = F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    kinds = F.coalesce(*[F.when(token.rlike(p), F.lit(math.log(len(a)))) for p, a in ENCODINGS])
    return usual + (F.length(token) - 1) * kinds + math.log(len(ENCODINGS))


def ordinary_text(docs: DataFrame) -> OrdinaryText:
    """Learn from ``docs`` (``text``) how ordinary text runs, and which p-values are low enough.

    Ordinary are all tokens too short for a key, and long ones that fail the randomness tests. Each
    different token counts once.
    """
    scratch = Scratch(docs.sparkSession, "secret-tokens")
    tokens = docs.select(F.explode(F.split("text", "[^A-Za-z0-9+/_=-]+")).alias("token")).where("length(token) > 1")
    tokens = scratch.land(tokens.distinct())
    long = F.length("token") >= 20
    random = F.when(long, randomness(F.col("token")) >= LEAST_RANDOM).otherwise(False)
    pairs = tokens.where(~random).select(F.explode(_pairs(F.col("token"))).alias("pair"))
    counts = {r.pair: r.n for r in pairs.groupBy("pair").agg(F.count("*").alias("n")).collect()}
    size, steps = len(CHARACTERS), []
    for first in range(0, size * size, size):
        row = [counts.get(first + k, 0) + 0.5 for k in range(size)]
        steps += [f"{math.log(n / sum(row)):.4f}" for n in row]
    table = ",".join(steps)
    tested = tokens.where(long & ~F.col("token").rlike(f"{ACCESS}|{HEX}"))
    value = F.when(random, F.ceil(4 * log_p_value(F.col("token"), table)) / 4).otherwise(0.0)
    found = sorted((r.value, r.n) for r in tested.groupBy(value.alias("value")).agg(F.count("*").alias("n")).collect())
    total, reached, limit = sum(n for _, n in found), 0, -math.inf
    for value, n in found:
        reached += n
        if value + math.log(total) <= math.log(FALSE_SHARE * reached):
            limit = value
    return OrdinaryText(table, limit)


def secrets(text: Column, ordinary: OrdinaryText) -> Column:
    """All secrets of a text as spans in order: known patterns, then random tokens apart from them."""
    known = known_secrets(text)
    if ordinary.limit == -math.inf:
        return sp.in_text_order(known, KINDS)
    strange = lambda s: log_p_value(s["value"], ordinary.steps) <= ordinary.limit
    tokens = F.filter(sp.find(text, "random", TOKEN), strange)
    random = lambda base: F.filter(sp.apart(tokens, base), lambda s: randomness(s["value"]) >= LEAST_RANDOM)
    return sp.in_text_order(sp.let(known, lambda base: F.concat(base, random(base))), KINDS)


def scan_secrets(docs: DataFrame, ordinary: OrdinaryText | None = None) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``; a null text has none.

    ``secrets`` holds a span for each secret, with its value. ``ordinary`` comes from ``ordinary_text``,
    by default over ``docs`` itself. Repeated rows give repeated results; other columns are not read.
    """
    ordinary = ordinary_text(docs) if ordinary is None else ordinary
    return docs.select("doc_id", secrets(F.col("text"), ordinary).alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    All columns, rows and clean texts stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), secrets(docs["text"], ordinary_text(docs)).alias("found"))
    clean = sp.redact(F.col("row.text"), F.col("found"))
    return rows.select(*[(clean if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the known secrets, and the places of all secrets, for every document."""
    found = scan_secrets(docs)
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(sp.listed(known), 256).alias("base_sha256"),
        sp.listed(F.col("secrets")).alias("spans"),
    )
