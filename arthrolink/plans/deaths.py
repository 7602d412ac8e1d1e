"""Death registrations: one record per linkable patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arthrolink.plans.episodes import linkable
from arthrolink.operators.topn import first_per_group

# Preference order of death-record match ranks; any other rank comes after these.
MATCH_RANK_ORDER = (1, 8, 0)


def clean_deaths(raw: DataFrame) -> DataFrame:
    """One row per linkable study_id: best match rank (1, 8, 0, then others), then earliest dod, lowest death_id."""
    rank = F.lit(len(MATCH_RANK_ORDER))
    for i in reversed(range(len(MATCH_RANK_ORDER))):
        rank = F.when(F.col("match_rank") == MATCH_RANK_ORDER[i], F.lit(i)).otherwise(rank)
    rows = raw.filter(linkable(F.col("study_id"))).withColumn("__rank", rank)
    return first_per_group(rows, ["study_id"], ["__rank", "dod", "death_id"], cols=["dod", "match_rank"])
