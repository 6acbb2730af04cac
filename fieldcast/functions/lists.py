"""List-valued text columns such as ``"['A', 'B']"``, ``'["A","B"]'`` or ``"[['A'], ['B']]"``.

Parsing deletes every square bracket and quote character, splits on commas, strips
white space from each piece and drops empty pieces.  Order, case and repeats are kept;
nesting is flattened; a comma inside a name splits it; null text gives an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIST_PUNCTUATION = """[]'\""""
#: Every Unicode white-space character.
_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_list(c) -> Column:
    """``array<string>`` of the items in list text; never null."""
    cleaned = F.translate(F.coalesce(_col(c), F.lit("")), _LIST_PUNCTUATION, "")
    pieces = F.transform(F.split(cleaned, ","), lambda x: F.btrim(x, F.lit(_SPACE)))
    return F.filter(pieces, lambda x: x != F.lit(""))


def first_item(items) -> Column:
    """First element of an array, or the empty string for an empty array."""
    return F.coalesce(F.get(_col(items), 0), F.lit(""))


def raw_item_count(c) -> Column:
    """Quick item count: number of commas plus one; null text counts 0 (``[]`` counts 1)."""
    text = _col(c)
    return F.when(text.isNull(), F.lit(0)).otherwise(
        (F.length(text) - F.length(F.regexp_replace(text, ",", "")) + 1).cast("int"))


def join_items(items, sep: str = " ") -> Column:
    """Items joined by ``sep``; the empty string for an empty array."""
    return F.array_join(_col(items), sep)
