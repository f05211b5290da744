"""Star schema access: filter fact tables and join them to their dimensions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc

from foliomart.functions.keys import to_date_key, date_from_key, packed, unpack_keys
from foliomart.functions.times import date_literal
from foliomart.models import dimensions
from foliomart.models.catalog import Models
from foliomart.models.lineage import FOREIGN_KEYS, MODEL_BY_PRIMARY_KEY
from foliomart.operators.joins import lookup_join
from foliomart.operators.rows import keep
from foliomart.sources.raw import Tables

HOLDINGS = "fact_holdings"
PRICES = "fact_market_prices"
SUMMARY = "fact_daily_portfolio_summary"

# Dimension attributes available for grouping and filtering, by foreign key.
ATTRIBUTES = {
    "date_key": ("full_date", "year", "month", "day"),
    "asset_key": ("ticker", "asset_name", "asset_type", "sector"),
    "client_key": ("client_id", "client_name"),
    "currency_key": ("currency_code",),
    "source_key": ("source_name", "source_type"),
}
DATE_ATTRIBUTES = ATTRIBUTES["date_key"]

# Aggregates fact rows to one row per combination of the given columns.
type Subtotals = Callable[[DataFrame, Sequence[str]], DataFrame]


def get_fact_attributes(*facts: str) -> set[str]:
    """Return the dimension attributes related to any of the given fact tables."""
    return {
        name for fact in facts for key in FOREIGN_KEYS[fact] for name in ATTRIBUTES[key]
    }


@dataclass(frozen=True)
class Slicers:
    """A page's filters: an inclusive date range and the selected ``values`` per attribute.

    An empty list of values applies no filter.
    """

    start: date | None = None
    end: date | None = None
    values: Mapping[str, Sequence] = field(default_factory=dict)

    def without(self, attributes: Iterable[str]) -> Self:
        """Return a copy with the selected values of the given attributes cleared."""
        return replace(self, values={**self.values, **dict.fromkeys(attributes, ())})

    def for_all_dates(self) -> Self:
        """Return a copy with all date filters removed."""
        return replace(self.without(DATE_ATTRIBUTES), start=None, end=None)

    def conditions(self) -> list[Column]:
        """Return the filter conditions that a row must satisfy."""
        conditions = [
            col(name).isin(*selected)
            for name, selected in self.values.items()
            if selected
        ]
        if self.start is not None:
            conditions.append(col("date_key") >= to_date_key(self.start))
        if self.end is not None:
            conditions.append(col("date_key") <= to_date_key(self.end))
        return conditions


NO_SLICERS = Slicers()


class StarSchema:
    """Query interface for the dimension and fact tables that ``tables`` resolves by name."""

    def __init__(self, tables: Tables, models: Models | None = None):
        self._tables = tables
        self._models = models

    @classmethod
    def live(cls, models: Models) -> Self:
        """Build a star schema over the raw tables. Facts keep their natural keys, avoiding most joins."""
        return cls(models.table, models)

    def rows(self, fact: str, attributes: Iterable[str], slicers: Slicers) -> DataFrame:
        """Return a fact table's filtered rows with at least the given attributes.

        Slicers on dimensions that the fact table does not reference are ignored.
        """
        related_attrs = get_fact_attributes(fact)
        slicers = slicers.without(set(slicers.values) - related_attrs)
        required_attrs = {
            *attributes,
            *(name for name, selected in slicers.values.items() if selected),
        }
        fact_df = self._fact(fact, slicers).withColumns(
            dimensions.date_attributes(date_from_key())
        )
        return self._sliced(self._described(fact, fact_df, required_attrs), slicers)

    def subtotals(
        self,
        fact: str,
        attributes: Sequence[str],
        slicers: Slicers,
        aggregate: Subtotals,
    ) -> DataFrame:
        """Pre-aggregate :meth:`rows` with ``aggregate``, then join the dimension attributes.

        Unfiltered dimensions, however large, are joined to only one row per grouping key.
        """
        fact_df = self.rows(fact, [], slicers)
        present_attrs = [name for name in attributes if name in fact_df.columns]
        missing_attrs = set(attributes).difference(present_attrs)
        join_keys = [
            key
            for key in FOREIGN_KEYS[fact]
            if missing_attrs.intersection(ATTRIBUTES[key])
        ]
        totals_df = unpack_keys(
            aggregate(packed(fact_df, *join_keys), [*present_attrs, *join_keys]),
            *join_keys,
        )
        return self._described(fact, totals_df, missing_attrs)

    def dates(self, slicers: Slicers) -> DataFrame:
        """Return the date dimension filtered by the date slicers."""
        non_date_attrs = set(slicers.values).difference(DATE_ATTRIBUTES)
        return self._sliced(self._tables("dim_date"), slicers.without(non_date_attrs))

    def _fact(self, name: str, slicers: Slicers) -> DataFrame:
        """Read a stored fact table, or build a live one with the slicers pushed down to its inputs."""
        if (models := self._models) is None:
            return self._tables(name)
        if slicers.conditions():
            ticker_filter = _combine_slicer_conditions(
                slicers, "asset_key", dimensions.tickers_with
            )
            client_filter = _combine_slicer_conditions(
                slicers, "client_key", lambda name, selected: col(name).isin(*selected)
            )
            # Daily returns depend on the client's previous trading day, which may precede the range.
            start = None if name == SUMMARY else slicers.start
            models = models.narrowed(ticker_filter, client_filter, start, slicers.end)
        if name == SUMMARY:
            return models.table(name)
        fact_df = models.keyed_trades if name == HOLDINGS else models.quotes
        # Client attributes come from the client register, not from the trading desk's entries.
        return fact_df.drop(*ATTRIBUTES["client_key"]).withColumns(
            dimensions.asset_attributes()
        )

    def _described(
        self, fact: str, df: DataFrame, required_attrs: set[str]
    ) -> DataFrame:
        """Join dimensions to add any required attributes that are missing from ``df``."""
        for key in FOREIGN_KEYS[fact]:
            if missing_attrs := sorted(
                required_attrs.intersection(ATTRIBUTES[key]).difference(df.columns)
            ):
                df = lookup_join(
                    df,
                    self._tables(MODEL_BY_PRIMARY_KEY[key]).select(key, *missing_attrs),
                    [key],
                )
        return df

    def _sliced(self, df: DataFrame, slicers: Slicers) -> DataFrame:
        """Apply the slicers. On stored tables, they are pushed down and prune ``week`` partitions."""
        if not (conditions := slicers.conditions()):
            return df
        if "week" in df.columns and slicers.start is not None:
            conditions.append(col("week") >= trunc(date_literal(slicers.start), "week"))
        if "week" in df.columns and slicers.end is not None:
            conditions.append(col("week") <= date_literal(slicers.end))
        condition = reduce(and_, conditions)
        return df.filter(condition) if self._models is None else keep(df, condition)


def _combine_slicer_conditions(
    slicers: Slicers, key: str, build_condition: Callable[[str, Sequence], Column]
) -> Column | None:
    """Combine one dimension's slicer conditions with AND, or return None if there are none."""
    filtered_attrs = [name for name in ATTRIBUTES[key] if slicers.values.get(name)]
    conditions = (
        build_condition(name, slicers.values[name]) for name in filtered_attrs
    )
    return reduce(and_, conditions) if filtered_attrs else None
