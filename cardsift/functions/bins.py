"""SQL expressions for equal-width binning between the bound expressions `lo` and `hi`."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EqualWidthBins:
    """Equal-width bins that include their lower edge. Only the last includes its upper edge."""

    lo: str
    hi: str
    count: int

    @property
    def width(self) -> str:
        return f"(({self.hi} - {self.lo}) / {self.count})"

    def edge(self, index: str) -> str:
        """Return the bin edge at zero-based `index`. The last edge is exactly `hi`."""
        return f"if(({index}) = {self.count}, {self.hi}, {self.lo} + ({index}) * {self.width})"

    def number_of(self, value: str) -> str:
        """Return the zero-based bin index of `value`.

        Floating-point division can put a value on an edge in the wrong bin, so divide only to
        find the nearest edge, then compare against that edge to choose the bin.
        """
        edge_index = f"rint(try_divide({value} - {self.lo}, {self.width}))"
        bin_index = (
            f"{edge_index} - int({value} < {self.lo} + {edge_index} * {self.width})"
        )
        return f"int(least(greatest({bin_index}, 0), {self.count - 1}))"
