"""Text cleaning and lookup expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from safra import lookups

# The characters Unicode (and Python's str.strip) treat as white space:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space. Spark's default
# trim() only removes the plain space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# A state at the end of a name, after a spaced dash or in brackets. It is not
# compared with the state of the code.
_STATE_SUFFIX = r"(?U)\s+(?:-\s+[A-Z]{2}|\([A-Z]{2}\))\z"


def trim_unicode(col: Column | str) -> Column:
    """Remove Unicode white space (tabs, no-break spaces...) from both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def strip_state_suffix(col: Column | str) -> Column:
    """Municipality name without a trailing ' - XX' or ' (XX)'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STATE_SUFFIX, "")


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def state_of_code(code: Column | str, states: dict[int, str] | None = None) -> Column:
    """State abbreviation from a municipality code (code div 100000), else NULL.

    Two-digit state-level codes and the unknown prefix 99 give NULL.
    """
    c = F.col(code) if isinstance(code, str) else code
    prefix = F.floor(c.cast("decimal(20,0)") / F.lit(100000)).cast("int")
    return F.try_element_at(_literal_map(states or lookups.STATE_BY_CODE), prefix)


def region_of_state(uf: Column | str, regions: dict[str, str] | None = None) -> Column:
    """Macro-region of a state abbreviation, else NULL."""
    c = F.col(uf) if isinstance(uf, str) else uf
    return F.try_element_at(_literal_map(regions or lookups.REGION_BY_STATE), c)
