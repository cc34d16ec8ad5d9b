"""String predicates used on keys and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: any character that is not Unicode white space (tabs, no-break
# spaces and the other White_Space code points included).
_VISIBLE_CHAR = r"(?U)\S"


def has_visible_char(c) -> Column:
    """True when the string holds at least one non-whitespace character.

    NULL and empty strings give false. Spark's ``trim`` strips only ASCII
    spaces, so the test is a regex instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(_VISIBLE_CHAR), F.lit(False))
