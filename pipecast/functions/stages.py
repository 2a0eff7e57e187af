"""Stage lookups as literal map expressions (constant-folded by Catalyst)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipecast import config


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_probability(stage: str | Column, table: dict[str, float] | None = None) -> Column:
    """Win probability of the stage rule; null for text outside the table."""
    table = config.STAGE_PROBABILITY if table is None else table
    return F.try_element_at(_literal_map(table), _col(stage)).cast("double")


def default_days(stage: str | Column, table: dict[str, int] | None = None) -> Column:
    """Default days to close of a stage; 0 for closed stages, null for unknown text."""
    table = config.STAGE_DEFAULT_DAYS if table is None else table
    return F.try_element_at(_literal_map(table), _col(stage)).cast("int")


def canonical_stage(raw: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Rewrite export stage aliases to canonical stages; other labels pass through."""
    aliases = config.STAGE_ALIASES if aliases is None else aliases
    raw = _col(raw)
    return F.coalesce(F.try_element_at(_literal_map(aliases), raw), raw)


def is_closed(stage: str | Column) -> Column:
    """True for Won or Lost; false for anything else, null included."""
    return F.coalesce(_col(stage).isin(*config.CLOSED_STAGES), F.lit(False))


def status_of(stage: str | Column) -> Column:
    """Won and Lost stay; every other stage, null included, is Open."""
    stage = _col(stage)
    return F.when(is_closed(stage), stage).otherwise(F.lit(config.OPEN))


def is_known_stage(stage: str | Column) -> Column:
    return F.coalesce(_col(stage).isin(*config.KNOWN_STAGES), F.lit(False))
