"""Segment definitions for depot-SKU keys, including the rule columns for each segment."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Segment:
    """A key segment: its display name in reports, key master column, rule columns and standard width."""

    name: str
    column: str
    condition: str
    target: str
    width: int


@dataclass(frozen=True)
class KeyLayout:
    """Composite key layout: the depot followed by the fixed-width SKU segments, without separators."""

    depot: Segment
    sku: tuple[Segment, ...]

    @property
    def segments(self) -> tuple[Segment, ...]:
        return (self.depot, *self.sku)

    @property
    def columns(self) -> list[str]:
        return [segment.column for segment in self.segments]

    @property
    def conditions(self) -> list[str]:
        return [segment.condition for segment in self.segments]

    @property
    def targets(self) -> list[str]:
        return [segment.target for segment in self.segments]

    @property
    def codes(self) -> list[str]:
        return self.conditions + self.targets

    @property
    def sku_width(self) -> int:
        return sum(segment.width for segment in self.sku)


# Column names and widths used by the price and rule tables.
DEFAULT_LAYOUT = KeyLayout(
    depot=Segment("depot", "depot", "sales_office_cond", "flip_sales_office", 4),
    sku=(
        Segment("product", "prode", "prod_code_cond", "flip_prod_code", 4),
        Segment("shade", "shade", "shade_code_cond", "flip_shade_code", 4),
        Segment("pack", "pack", "pack_code_cond", "flip_pack_code", 3),
    ),
)
