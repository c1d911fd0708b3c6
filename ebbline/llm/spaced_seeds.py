"""Benchmark overlap criteria, and spaced seed masks guaranteed to detect every overlap.

In a mask, ``#`` marks a word that must match and ``-`` is a wildcard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

# Positions within a window are passed to Spark as a bitmask, which must fit in one integer.
_MAX_WINDOW_WIDTH = 63


def get_match_positions(mask: str) -> list[int]:
    """Return the positions in ``mask`` that must match."""
    return [i for i, symbol in enumerate(mask) if symbol == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for detecting overlaps with benchmark items.

    An overlap is ``window`` consecutive words of an item with at most ``substitutions`` mismatches.
    The ``masks`` must detect every such overlap. Shorter items are matched in full using a derived
    mask, with the substitution limit scaled to their length and rounded down. Items with fewer than
    ``min_words`` words are skipped because they would match by chance.
    """

    masks: Sequence[str] = ("#######", "###-#--###", "##--###-#-#")
    window: int = 13
    substitutions: int = 2
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.substitutions < self.window <= _MAX_WINDOW_WIDTH
            and self.min_words > 0
        ):
            raise ValueError(
                "a window has up to 63 words, not all replaced, and an item has one"
            )
        if missed := self._missed(self.masks, self.window):
            raise ValueError(f"no mask survives substitutions at {missed[0]}")

    def replaceable(self, width: int) -> list[tuple[int, ...]]:
        """Return all maximal sets of substitution positions in a window of ``width`` words."""
        return list(
            combinations(range(width), self.substitutions * width // self.window)
        )

    def masks_for(self, width: int) -> Sequence[str]:
        """Return ``masks`` for a full window, or else the highest-weight lossless periodic mask."""
        if width == self.window:
            return self.masks
        gap = "-" * len(self.replaceable(width)[0])
        lengths = range(1, width + 1)
        patterns = [("#" * run + gap) * width for run in lengths]
        periodic_masks = {
            pattern[:span].rstrip("-") for pattern in patterns for span in lengths
        }
        masks_by_weight = sorted(
            periodic_masks, key=lambda mask: (-mask.count("#"), mask)
        )
        return [
            next(mask for mask in masks_by_weight if not self._missed([mask], width))
        ]

    def _missed(self, masks: Sequence[str], width: int) -> list[tuple[int, ...]]:
        placements = [
            {shift + position for position in get_match_positions(mask)}
            for mask in masks
            for shift in range(width - len(mask) + 1)
        ]
        return [
            r
            for r in self.replaceable(width)
            if not any(p.isdisjoint(r) for p in placements)
        ]
