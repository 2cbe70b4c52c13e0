"""Product-name parsing for the till feed: salsa filter, pack size, brand word and brand aliases."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brand words that name the same brand as another word on the shelf, mapped to the kept name.
BRAND_ALIASES = {
    "Red": "RRD",
    "Natural": "NCC",
    "Grain": "GrainWaves",
    "GrnWves": "GrainWaves",
    "Snbts": "Sunbites",
    "WW": "Woolworths",
    "Infzns": "Infuzions",
    "Smith": "Smiths",
}


def is_salsa(name: Column, word: str = "salsa") -> Column:
    """True when the product name contains ``word`` in any letter case; NULL names give False."""
    return F.coalesce(F.lower(name).contains(word.lower()), F.lit(False))


def pack_size(name: Column) -> Column:
    """The first run of ASCII digits as an INT; NULL without digits or when it does not fit."""
    digits = F.regexp_extract(name, "[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def first_word(name: Column) -> Column:
    """The first whitespace-delimited word, leading spaces ignored; NULL for blank names."""
    word = F.regexp_extract(name, r"\S+", 0)
    return F.when(word != "", word)


def canonical_brand(brand: Column, aliases: dict[str, str] | None = None) -> Column:
    """Replace a brand word equal (whole value, case-sensitive) to an alias by its kept name."""
    aliases = BRAND_ALIASES if aliases is None else aliases
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(aliases.items())])
    return F.coalesce(F.try_element_at(mapping, brand), brand)


def brand(name: Column, aliases: dict[str, str] | None = None) -> Column:
    return canonical_brand(first_word(name), aliases)


def unit_price(sales: Column, qty: Column) -> Column:
    """Line amount per pack as a DOUBLE; NULL for a zero quantity or a missing amount."""
    return F.when(qty != 0, sales.cast("double") / qty)


def itemset_label(items: Column) -> Column:
    """An item set written as its sorted members joined by commas."""
    return F.array_join(F.array_sort(items), ",")
