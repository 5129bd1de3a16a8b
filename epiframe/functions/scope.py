"""Which rows an analysis looks at.

Countries and aggregates (World, continents, groups) share one panel, and
only the ``continent`` field separates them.  Aggregate rows carry NULL, an
empty string or spaces there.  Each analysis keeps its own choice of scope:

* ``not_null`` -- continent is not NULL; blank aggregates stay in
* ``named``    -- continent without trailing spaces is non-empty (countries)
* ``blank``    -- continent without trailing spaces is empty (NULL excluded)
* ``all``      -- every row
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCOPES = ("not_null", "named", "blank", "all")

# Aggregate locations that the regional death extract leaves out.
EXCLUDED_AGGREGATES = ("World", "European Union", "International")


def continent_scope(scope: str, continent: str = "continent") -> Column:
    """Predicate for one of the continent scopes listed above."""
    c = F.col(continent)
    if scope == "not_null":
        return c.isNotNull()
    if scope == "named":
        return F.rtrim(c) != F.lit("")
    if scope == "blank":
        return F.rtrim(c) == F.lit("")
    if scope == "all":
        return F.lit(True)
    raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")


def trimmed(column: str) -> Column:
    """Text with trailing spaces removed, so 'X ' and 'X' compare equal."""
    return F.rtrim(F.col(column))


def not_in_ignoring_case(column: str, values=EXCLUDED_AGGREGATES) -> Column:
    """True when the text, lower-cased and without trailing spaces, is not
    one of ``values``; NULL text gives NULL and so drops out of a filter."""
    lowered = [v.lower() for v in values]
    return ~F.lower(F.rtrim(F.col(column))).isin(lowered)


def name_matches(pattern: str, column: str = "location") -> Column:
    """A name pattern, ignoring case: '%' is any run, '_' one character and
    every other character, a backslash too, stands for itself."""
    return F.col(column).ilike(pattern.replace("\\", "\\\\"))
