"""Named validation rules evaluated as one array column of broken rule names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def broken(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules that fail, in the given order.

    Each rule is (name, predicate that holds for a good row).  A null predicate counts as a
    failure; wrap it in ``coalesce(pred, True)`` where null must pass, as check
    constraints do.
    """
    names = [F.when(~F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def passes_when_null(pred: Column) -> Column:
    """A check-constraint predicate: null passes."""
    return F.coalesce(pred, F.lit(True))
