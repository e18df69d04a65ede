"""Mapping from industry codes to broad sectors, based on each code's two-digit division."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, get, lit, substring, when

from panelspark.functions.numeric import constant
from panelspark.functions.parsing import parse_integer

SECTORS = ("Agro", "Industria", "Servicos", "Setor Publico")
UNCLASSIFIED = "Outros"
TOTAL = "Total"
SECTORS_AND_TOTAL = (*SECTORS, TOTAL)


@dataclass(frozen=True)
class SectorRule:
    """A mapping from inclusive division ranges to sectors. The first matching range takes precedence."""

    ranges: tuple[tuple[int, int, str], ...]
    fallback: str

    def classify(self, division: Column) -> Column:
        """Return the division's sector, or the fallback if the division is null or matches no range."""
        sector_by_division = [
            next(
                (sector for low, high, sector in self.ranges if low <= code <= high),
                None,
            )
            for code in range(100)
        ]
        return coalesce(
            get(constant(sector_by_division, "array<string>"), division),
            lit(self.fallback),
        )


# National industry classification divisions: agriculture, mining and manufacturing, public administration, services.
_AGRICULTURE = (1, 3, "Agro")
_INDUSTRY = (5, 33, "Industria")
_PUBLIC = (84, 84, "Setor Publico")
_SERVICES = (35, 99, "Servicos")

# Employers: codes outside the classification are left unclassified.
STRICT = SectorRule((_AGRICULTURE, _INDUSTRY, _PUBLIC, _SERVICES), UNCLASSIFIED)
# Micro-firms: nearly all sell services, so unknown codes default to that sector.
DEFAULT_TO_SERVICES = SectorRule((_AGRICULTURE, _INDUSTRY, _PUBLIC), "Servicos")
# Employers, with public administration merged into services.
MERGED_SERVICES = SectorRule((_AGRICULTURE, _INDUSTRY, _SERVICES), UNCLASSIFIED)


def leading_division(code: Column) -> Column:
    """Parse the first two characters of a code as an integer, or return null unless both are digits."""
    return when(code.rlike(r"\A[0-9]{2}"), substring(code, 1, 2).try_cast("int"))


def numeric_division(code: Column, digits: int = 5) -> Column:
    """Extract the division from a code of width ``digits`` whose leading zero may have been stripped."""
    return floor(parse_integer(code) / 10 ** (digits - 2)).try_cast("int")
