"""Named date ranges used to partition the large tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

RANGE_COLUMN = "range_name"


@dataclass(frozen=True)
class DateRanges:
    """Ranges defined by ascending exclusive upper bounds, plus a catch-all for later dates."""

    bounds: tuple[tuple[str, date], ...]
    rest: str = "p_future"

    def __post_init__(self) -> None:
        if self._limits != sorted(set(self._limits)):
            raise ValueError("Range bounds must rise strictly")
        if len(set(self.names)) != len(self.names):
            raise ValueError("Range names must differ")
        if not all(name.isidentifier() for name in self.names):
            raise ValueError(
                "Range names become folder names and must be plain identifiers"
            )

    @classmethod
    def yearly(cls, first_year: int, last_year: int) -> DateRanges:
        years = range(first_year, last_year + 1)
        return cls(tuple((f"p{year}", date(year + 1, 1, 1)) for year in years))

    @classmethod
    def monthly(cls, first_year: int, last_year: int) -> DateRanges:
        """Build one range per month, for stores that are archived or exported monthly."""
        return cls(
            tuple(
                (f"p{year}_{month:02}", date(year + month // 12, month % 12 + 1, 1))
                for year in range(first_year, last_year + 1)
                for month in range(1, 13)
            )
        )

    @classmethod
    def from_json(cls, data: dict) -> DateRanges:
        bounds = tuple(
            (name, date.fromisoformat(limit)) for name, limit in data["bounds"]
        )
        return cls(bounds, data["rest"])

    def to_json(self) -> dict:
        return {
            "bounds": [[name, str(limit)] for name, limit in self.bounds],
            "rest": self.rest,
        }

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.bounds] + [self.rest]

    @property
    def _limits(self) -> list[date]:
        return [limit for _, limit in self.bounds]

    def name_of(self, date_column: str) -> Column:
        """Return an expression that maps each date to its range name."""
        day = col(date_column)
        cases = (when(day < limit, name) for name, limit in self.bounds)
        return coalesce(*cases, lit(self.rest))


DECLARED_RANGES = DateRanges.yearly(2023, 2025)
