"""Rules for user actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def action_kind(action: Column) -> Column:
    """The kind of an action as one spelling: without blanks around it, in lower case."""
    return F.lower(F.btrim(action, F.lit(" \t")))
