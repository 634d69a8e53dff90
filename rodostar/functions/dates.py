"""Date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rodostar import domain


# Shape of text each layout can parse: four-digit years, one- or two-digit days and months.
_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "yyyy/M/d": r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def parse_date(c: Column, formats: Sequence[str] = domain.DATE_FORMATS) -> Column:
    """First layout that yields a real calendar date; NULL for anything else.

    ``try_to_date`` is strict, so ``31/02/2021`` and a bare ``2021`` are NULL
    rather than being rolled over or guessed.  A layout is only tried on
    text of its shape, which spares the parser a failed attempt per row.
    """
    attempts = []
    for fmt in formats:
        parsed = F.try_to_date(c, fmt)
        shape = _SHAPES.get(fmt)
        attempts.append(F.when(c.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)
