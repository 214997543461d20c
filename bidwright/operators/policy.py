"""The numbers the bid rules use, gathered in one frozen policy."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BidPolicy:
    """Bid rule parameters; the defaults are those of the pricing brief and its code.

    - ``min_conversions``: a level prices a keyword when it has more than this
      many conversions (10).
    - ``stock_share_percent``: the coded stock rule sets the bid to this percent
      of the stock shortfall share (50).
    - ``stock_divisor``: the documented stock rule reduces the bid by the
      shortfall share divided by this (2, that is half the shortfall).
    - ``market_divisor``: both market rules halve the market effect (2).
    - ``qs_high`` and ``qs_low``: the quality-score bands, above 7, above 5 up
      to 7, and the rest.
    - ``top_weight`` and ``first_weight``: the low-QS cap blends the top-of-page
      and first-position estimates 0.9 to 0.1.
    - ``ceiling``: no bid above 12.
    """

    min_conversions: int = 10
    stock_share_percent: float = 50.0
    stock_divisor: float = 2.0
    market_divisor: float = 2.0
    qs_high: float = 7.0
    qs_low: float = 5.0
    top_weight: float = 0.9
    first_weight: float = 0.1
    ceiling: float = 12.0


DEFAULT_POLICY = BidPolicy()
