"""Places in a text as Spark columns: finding them by pattern, listing them, and redacting them.

A span is ``struct<kind: string, start: int, stop: int, value: string>``; positions count code
points from 0 and ``stop`` is the first one after the span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,stop:int,value:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"
BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column) -> Column:
    """``start`` combined with the first value, with the first two, and so on, for an array of integers.

    Values are combined within blocks first, then block by block, so that long arrays take time
    nearly in proportion to their length. ``combine`` may take them in any grouping.
    """

    def fold(array: Column, first: Column) -> Column:
        add = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
        return F.when(F.size(array) > 0, F.aggregate(F.slice(array, 2, BLOCK), F.array(combine(first, array[0])), add))

    def joined(blocks: Column) -> Column:
        add = lambda done, b: F.concat(done, F.array(combine(F.element_at(done, -1), F.element_at(b, -1))))
        moved = lambda b, x: F.transform(b, lambda y: combine(x, y))
        each = lambda before: F.flatten(F.transform(blocks, lambda b, i: let(before[i], lambda x: moved(b, x))))
        return let(F.aggregate(blocks, F.array(start), add), each)

    def blocks(array: Column) -> Column:
        places = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / BLOCK).cast("int"))
        return let(F.transform(places, lambda k: fold(F.slice(array, k * BLOCK + 1, BLOCK), start)), joined)

    return let(values, lambda v: F.when(F.size(v) > 0, blocks(v)).otherwise(F.slice(F.array(start), 1, 0)))


def find(text: Column, kind: str, pattern: str | Column) -> Column:
    """All matches of a Java regular expression in ``text``, leftmost first and without overlap.

    Matches are marked in a copy of the text, which is then cut at the marks; the control characters
    used as marks are first replaced by another one where the text has them. Null counts as empty.
    """
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\x01"), F.lit("\x03")), F.lit("\x02"), F.lit("\x03"))
    pieces = F.split(F.regexp_replace(plain, pattern, F.lit("\x01$0\x02")), "\x01")

    def spans(cut: Column) -> Column:
        sizes = F.transform(cut, lambda p, i: F.length(p) - (i > 0).cast("int"))
        ends = running(sizes, lambda a, b: a + b, F.lit(0))

        def span(piece: Column, end: Column) -> Column:
            value, start = F.substring_index(piece, "\x02", 1), end - F.length(piece) + 1
            return F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value")
            )

        return let(ends, lambda e: F.zip_with(F.slice(cut, 2, F.size(cut)), F.slice(e, 2, F.size(e)), span))

    return let(pieces, lambda cut: F.when(F.size(cut) > 1, spans(cut)).otherwise(F.expr(NO_SPANS)))


def in_text_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the order of ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    key = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["stop"])
    return _sorted(spans, key)


def by_kind(spans: Column, kinds: list[str]) -> Column:
    """Spans by the order of ``kinds``, then by start."""
    order = F.array(*[F.lit(k) for k in kinds])
    return _sorted(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["stop"]))


def _sorted(spans: Column, key: Callable[[Column], Column]) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(key(s).alias("key"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``, in order of start.

    Both are sorted together; the furthest end before a span and the next start after it decide.
    """
    marked = lambda own, array: F.transform(
        array, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["stop"].alias("stop"), s.alias("span"))
    )
    last = (1 << 31) - 1

    def free(rows: Column) -> Column:
        ends = F.transform(rows, lambda r: F.when(r["own"], 0).otherwise(r["stop"]))
        starts = F.reverse(F.transform(rows, lambda r: F.when(r["own"], last).otherwise(r["start"])))
        checked = F.arrays_zip(
            rows.alias("row"), running(ends, F.greatest, F.lit(0)).alias("end"), F.reverse(running(starts, F.least, F.lit(last))).alias("next")
        )
        good = F.filter(checked, lambda r: r["row"]["own"] & (r["end"] <= r["row"]["start"]) & (r["next"] >= r["row"]["stop"]))
        return F.transform(good, lambda r: r["row"]["span"])

    both = lambda own, other: let(F.array_sort(F.concat(marked(True, own), marked(False, other))), free)
    checked = lambda own, other: F.when((F.size(own) > 0) & (F.size(other) > 0), both(own, other)).otherwise(own)
    return let(spans, lambda own: let(others, lambda other: checked(own, other)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span, in order of start, replaced by its kind in brackets.

    Spans that overlap are replaced together, under the name of the first. The text is cut into
    stretches of ``BLOCK`` spans first, as finding a place takes time in proportion to what lies before.
    """

    def stretch(rows: Column, own: Column, begin: Column) -> Column:
        label = lambda r: F.concat(F.lit("["), F.upper(r["span"]["kind"]), F.lit("]"))
        part = lambda r: F.when(
            r["span"]["start"] >= r["before"],
            F.concat(F.substring(own, r["before"] - begin + 1, r["span"]["start"] - r["before"]), label(r)),
        ).otherwise("")
        return F.array_join(F.transform(rows, part), "")

    def cut(rows: Column) -> Column:
        def block(k: Column) -> Column:
            own = F.slice(rows, k * BLOCK + 1, BLOCK)
            begin, end = (lambda r: r[0]["before"]), (lambda r: F.element_at(r, -1)["span"]["start"])
            return let(own, lambda r: let(F.substring(text, begin(r) + 1, F.greatest(end(r) - begin(r), F.lit(0))), lambda t: stretch(r, t, begin(r))))

        places = F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int"))
        final = F.greatest(F.element_at(rows, -1)["before"], F.element_at(rows, -1)["span"]["stop"])
        return F.concat(F.array_join(F.transform(places, block), ""), F.substring(text, final + 1, F.length(text)))

    def marked(found: Column) -> Column:
        stops = F.concat(F.array(F.lit(0)), F.transform(found, lambda s: s["stop"]))
        before = F.slice(running(stops, F.greatest, F.lit(0)), 1, F.size(found))
        rows = F.zip_with(found, before, lambda s, b: F.struct(s.alias("span"), b.alias("before")))
        return F.when(F.size(found) > 0, let(rows, cut)).otherwise(text)

    return let(spans, marked)
