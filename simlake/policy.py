"""The two rule sets of the export and review jobs.

``DEFAULT`` is the production rule set.  ``GUIDE`` is the alternative one: runs without
steps or with fewer than three final bodies fail, re-export replaces the catalog copy and
keeps the first export time, retries are capped and wait, reviews have two status bands
and may carry no score, a body name is unique within a run and step, run-size rules are
checked when headers are ingested, and retention spares runs under review or of interest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review statuses of a catalog run.
PENDING, UNDER_REVIEW, OF_INTEREST, NO_INTEREST = "PENDING", "UNDER_REVIEW", "OF_INTEREST", "NO_INTEREST"
# Export statuses of the ledger.
SUCCESS, FAILED = "SUCCESS", "FAILED"


@dataclass(frozen=True)
class Policy:
    name: str
    no_steps_fails: bool
    reexport_replaces: bool
    keeps_first_export: bool
    two_band_status: bool
    null_score_allowed: bool
    unique_body_names: bool
    size_rules_on_ingest: bool = False
    min_final_bodies: int = 3

    def status_of(self, score: Column) -> Column:
        """Review status set by a deciding score."""
        if self.two_band_status:
            return F.when(score >= 4, F.lit(OF_INTEREST)).otherwise(F.lit(UNDER_REVIEW))
        return (F.when(score >= 4, F.lit(OF_INTEREST))
                 .when(score >= 2, F.lit(UNDER_REVIEW))
                 .when(score == 1, F.lit(NO_INTEREST)))

    def score_ok(self, score: Column) -> Column:
        """Whether a submitted score is acceptable."""
        in_range = score.between(1, 5)
        if self.null_score_allowed:
            return score.isNull() | in_range
        return F.coalesce(in_range, F.lit(False))


DEFAULT = Policy("default", no_steps_fails=False, reexport_replaces=False,
                 keeps_first_export=False, two_band_status=False, null_score_allowed=False,
                 unique_body_names=False)
GUIDE = Policy("guide", no_steps_fails=True, reexport_replaces=True,
               keeps_first_export=True, two_band_status=True, null_score_allowed=True,
               unique_body_names=True, size_rules_on_ingest=True)
