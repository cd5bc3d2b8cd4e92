"""Registry of source specs by name. To add a source, define its spec and register it here.

Shared jobs process each row using the spec named in its ``source`` column. Sources without their
own spec fall back to ``HELPDESK``, the incident system.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from pageledger.sources.helpdesk import HELPDESK
from pageledger.sources.spec import SourceSpec
from pageledger.sources.storefront import STOREFRONT
from pageledger.sources.tracking import TRACKING_LOOKUP

SOURCES = {spec.name: spec for spec in (HELPDESK, STOREFRONT, TRACKING_LOOKUP)}

_OTHERS = [spec for spec in SOURCES.values() if spec is not HELPDESK]


def get_source_spec(name: str) -> SourceSpec:
    """Return the spec registered under ``name``."""
    if name not in SOURCES:
        raise ValueError(
            f"no source is called {name!r}; choose from {', '.join(sorted(SOURCES))}"
        )
    return SOURCES[name]


def matches_source(spec: SourceSpec) -> Column:
    """Return a predicate for rows whose source resolves to ``spec``."""
    if spec is not HELPDESK:
        return col("source") == spec.name
    return (
        ~col("source").isin([other.name for other in _OTHERS]) | col("source").isNull()
    )


def by_source(value: Callable[[SourceSpec], Column]) -> Column:
    """Build a CASE expression that evaluates to ``value(spec)`` for each row's source spec."""
    case_expr = value(HELPDESK)
    for spec in _OTHERS:
        case_expr = when(matches_source(spec), value(spec)).otherwise(case_expr)
    return case_expr


def get_source_specs(rows: DataFrame) -> list[SourceSpec]:
    """Return the distinct specs used by ``rows``, or ``[HELPDESK]`` if there are no rows."""
    names = rows.select(by_source(lambda spec: lit(spec.name))).distinct().collect()
    return [SOURCES[name] for (name,) in sorted(names)] or [HELPDESK]


def split_by_source(rows: DataFrame) -> list[tuple[SourceSpec, DataFrame]]:
    """Split ``rows`` by spec: always ``HELPDESK`` first, then every other spec that has rows."""
    specs = dict.fromkeys(
        [HELPDESK, *get_source_specs(rows.filter(~matches_source(HELPDESK)))]
    )
    return [(spec, rows.filter(matches_source(spec))) for spec in specs]
