"""Finding, separating and redacting spans against plain Python, also in texts with very many of them."""

import random
import re

from pyspark.sql import functions as F

from basketledger.llm import spans as sp


def test_spans_match_plain_python(spark):
    draw = random.Random(5)
    texts = [None, "", "12", "é12\x01\x0234"] + ["".join(draw.choices("12ab é\U0001F600", k=n)) for n in (5, 70, 900, 9000)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    digits, letters = sp.find(F.col("text"), "digits", "[0-9]+"), sp.find(F.col("text"), "mixed", "[0-9]?[a-z]+")
    rows = df.select("text", digits.alias("d"), letters.alias("m"), sp.apart(letters, digits).alias("apart"))
    both = sp.in_text_order(F.concat("d", "m"), ["digits", "mixed"])
    rows = rows.withColumn("clean", sp.redact(F.col("text"), both)).collect()
    for row in rows:
        text = row.text or ""
        found = {k: [(m.start(), m.end()) for m in re.finditer(p, text)] for k, p in (("d", "[0-9]+"), ("m", "[0-9]?[a-z]+"))}
        assert [[(s.start, s.stop) for s in row[k]] for k in "dm"] == [found["d"], found["m"]]
        taken = {i for a, b in found["d"] for i in range(a, b)}
        assert [(s.start, s.stop) for s in row.apart] == [(a, b) for a, b in found["m"] if not taken & set(range(a, b))]
        out, at = [], 0
        for a, kind, b in sorted([(a, "DIGITS", b) for a, b in found["d"]] + [(a, "MIXED", b) for a, b in found["m"]]):
            if a >= at:
                out += [text[at:a], f"[{kind}]"]
            at = max(at, b)
        assert (row.clean or "") == "".join(out) + text[at:]


def test_a_hundred_thousand_spans_in_one_text(spark):
    df = spark.createDataFrame([("ab 12 " * 100_000,)], "text string")
    digits, letters = sp.find(F.col("text"), "digits", "[0-9]+"), sp.find(F.col("text"), "letters", "[a-z]+")
    clean = sp.redact(F.col("text"), sp.apart(digits, letters))
    assert df.select(clean.alias("text")).first().text == "ab [DIGITS] " * 100_000
