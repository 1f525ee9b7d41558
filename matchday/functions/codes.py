"""Code lists of the application and the parsing of typed form values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Playing positions: code and the label the pages show.
POSITIONS = {"GK": "Goalkeeper", "DF": "Defender", "MF": "Midfielder", "FD": "Forward"}
POSITION_CODES = list(POSITIONS)

# Result codes as stored for team 1, and the decision methods.
RESULT_CODES = ["WIN", "DRAW", "LOSS"]
METHOD_CODES = ["N", "P"]

# Support roles: AC is shown as manager, CH as coach.
MANAGER, COACH = "AC", "CH"


def position_label(code: Column) -> Column:
    """Label of a known position code; null for anything else."""
    items = list(POSITIONS.items())
    first_code, first_label = items[0]
    out = F.when(code == F.lit(first_code), F.lit(first_label))
    for key, label in items[1:]:
        out = out.when(code == F.lit(key), F.lit(label))
    return out


def position_label_or_code(code: Column) -> Column:
    """Label of a known position code, else the code itself."""
    return F.coalesce(position_label(code), code)


def digits_value(text: Column) -> Column:
    """BIGINT of a string made only of ASCII digits, else null (also when too large)."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def score_parts(score: Column) -> tuple[Column, Column]:
    """Goals of team 1 and team 2 from a score such as ``2-1`` or ``2 - 1``.

    The text is split on ``-``; each of the first two parts must be digits once
    blanks are trimmed, otherwise the part is null.
    """
    parts = F.split(score, "-")
    return (
        digits_value(F.trim(F.get(parts, 0))),
        digits_value(F.trim(F.get(parts, 1))),
    )
