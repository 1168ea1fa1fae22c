"""Tests on JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when the whole text is one well-formed JSON object.

    ``json_object_keys`` is NULL for invalid JSON and for anything but an object, and
    accepts repeated keys, as common JSON parsers do. It stops at the end of the first
    value, so the text is also read as the only element of a list and as the only
    member of an object: whatever follows the first value breaks one of the two.
    """
    alone_in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone_in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}")))) == 1
    closed = text.rlike(r"\}\s*$")
    return F.coalesce(F.json_object_keys(text).isNotNull() & closed & alone_in_list & alone_in_object, F.lit(False))
