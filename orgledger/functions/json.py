"""JSON access on text columns, through Spark's VARIANT type.

``try_parse_json`` rejects malformed text and objects that repeat a key, so a list
delivered that way yields no elements at all, the same as NULL or empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_array(text) -> Column:
    """The top-level JSON array in ``text`` as ``array<variant>``; NULL when not an array."""
    return F.try_parse_json(_col(text)).try_cast("array<variant>")




def json_text(element, path: str) -> Column:
    """Text of the scalar at ``path`` in a variant; NULL when missing, JSON null or nested.

    Numbers and booleans come back as their JSON spelling, objects and arrays as NULL.
    """
    element = _col(element)
    value = F.try_variant_get(element, path, "variant")
    kind = F.schema_of_variant(value)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~nested, F.try_variant_get(element, path, "string"))


def json_list_size(element, path: str) -> Column:
    """Length of the array at ``path``; NULL when missing, JSON null or not an array."""
    return F.size(F.try_variant_get(_col(element), path, "array<variant>"))
