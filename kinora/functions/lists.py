"""List-valued text columns and set similarity.

Catalog list columns hold Python-literal text such as ``['a', "b's", None]``.
They are parsed JVM-side: text that is a whole list is turned into JSON, with
bare ``None`` as ``null``, and read with ``from_json``. Text that is null,
empty or not a list parses to the empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_LIST = rf"(?s)^\s*+\[(?:\s*+(?:{_QUOTED}|None|[-+]?\d[\d.]*+)\s*+(?:,|(?=\])))*+\s*+\]\s*+$"
# Each match starts where the last one ended, so that quoted text is always skipped as a whole.
_NEXT_NONE = rf"(?s)\G((?:{_QUOTED}|[^'\"N])*+)None"
_NEXT_HEX_ESCAPE = r"(?s)\G((?:[^\\]|\\[^x])*+)\\x"


# What the same name at rank 1, 2 and 3 of two ranked lists adds to their similarity.
RANK_BONUS = (0.5, 0.3, 0.2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_list(c, distinct: bool = True, drop_nulls: bool = True) -> Column:
    """Python-literal list text -> ``array<string>``.

    By default None elements and repeats are dropped (first occurrence kept);
    null, empty or unreadable text gives ``[]``.
    """
    text = F.regexp_replace(F.when(F.rlike(_col(c), F.lit(_LIST)), _col(c)), _NEXT_NONE, "$1null")
    text = F.regexp_replace(F.regexp_replace(text, _NEXT_HEX_ESCAPE, r"$1\\u00"), r",\s*\]\s*$", "]")
    parsed = F.from_json(text, "array<string>", {
        "allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"})
    if drop_nulls:
        parsed = F.array_compact(parsed)
    if distinct:
        parsed = F.array_distinct(parsed)
    return F.coalesce(parsed, F.array().cast("array<string>"))


def literal_dict_number(c, key: str) -> Column:
    """A numeric field of Python-literal dict text as a double (null when unreadable or absent)."""
    text = F.regexp_replace(_col(c), r"([:{,]\s*)None(\s*(?=[,}]))", "$1null$2")
    parsed = F.from_json(text, f"struct<`{key}`:string>", {"allowSingleQuotes": "true"})
    return parsed[key].try_cast("double")


def comma_list(c, trim: bool = True, distinct: bool = True) -> Column:
    """Comma-separated text -> ``array<string>``; empties dropped, null gives ``[]``.

    ``trim`` trims each element; ``distinct`` drops repeats keeping first occurrence.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    if trim:
        parts = F.transform(parts, lambda x: F.trim(x))
    parts = F.filter(parts, lambda x: x != "")
    if distinct:
        parts = F.array_distinct(parts)
    return parts


def set_cosine(a, b) -> Column:
    """``|a ∩ b| / sqrt(|a|·|b|)`` over deduplicated arrays; 1 when both are empty, 0 when one is."""
    a, b = _col(a), _col(b)
    na, nb = F.size(a), F.size(b)
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when((na == 0) & (nb == 0), F.lit(1.0))
        .when((na == 0) | (nb == 0), F.lit(0.0))
        .otherwise(shared / F.sqrt((na * nb).cast("double")))
    )


def ranked_similarity(a, b, names_a=None, names_b=None) -> Column:
    """Similarity of two weight-ordered ``array<struct<name, weight>>`` lists.

    1 when both are empty or names and weights are all equal; otherwise the
    mean of the name cosine and a bonus of 0.5, 0.3 and 0.2 for the same name
    at ranks 1, 2 and 3. ``names_a`` and ``names_b`` are the lists' names, where they are at hand.
    """
    a, b = _col(a), _col(b)
    names_a = F.transform(a, lambda x: x["name"]) if names_a is None else _col(names_a)
    names_b = F.transform(b, lambda x: x["name"]) if names_b is None else _col(names_b)
    bonus = F.lit(0.0)
    for idx, w in enumerate(RANK_BONUS):
        same = F.coalesce(F.get(names_a, idx) == F.get(names_b, idx), F.lit(False))
        bonus = bonus + F.when(same, F.lit(w)).otherwise(F.lit(0.0))
    identical = (F.size(a) == F.size(b)) & F.coalesce(a == b, F.lit(False))
    return F.when(identical, F.lit(1.0)).otherwise((set_cosine(names_a, names_b) + bonus) / 2)
