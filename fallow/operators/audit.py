"""Audit the intermediate stages of a run, all derived from one table with a row per entity."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Stage(NamedTuple):
    """A stage's membership condition and the columns that explain why an entity meets it."""

    condition: Column
    detail: Sequence[Column | str]


def stage_audit(assessed: DataFrame, stages: Mapping[str, Stage]) -> DataFrame:
    """Return ``stage, entity_id, entity_name, detail`` for each stage an entity is in; ``detail`` is JSON."""
    memberships = [
        F.when(
            stage.condition,
            F.struct(
                F.lit(name).alias("stage"),
                F.to_json(F.struct(*stage.detail), {"ignoreNullFields": "false"}).alias(
                    "detail"
                ),
            ),
        )
        for name, stage in stages.items()
    ]
    exploded = assessed.select(
        "entity_id", "entity_name", F.inline(F.array(*memberships))
    )
    return exploded.filter(F.col("stage").isNotNull()).select(
        "stage", "entity_id", "entity_name", "detail"
    )


def stage_counts(assessed: DataFrame, stages: Mapping[str, Stage]) -> DataFrame:
    """Return ``stage, entity_count`` for every stage, including empty ones."""
    totals = assessed.agg(
        *(F.count_if(stage.condition).alias(name) for name, stage in stages.items())
    )
    return totals.unpivot([], list(stages), "stage", "entity_count")
