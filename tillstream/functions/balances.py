"""State update function that tracks a card's points balance across segments (``stretch`` column).

This module runs on executors and therefore imports nothing from the package.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE = "balance long, peak long"
OPENINGS = (
    "CustomerCardNo string, batch long, stretch long, base long, earlier_peak long"
)
_OPENING_COLUMNS = [column.split()[0] for column in OPENINGS.split(",")]


def carry_over(
    card: tuple, totals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield the card's opening balance and prior peak for each new segment, and update its state."""
    balance, peak = state.getOption or (0, 0)
    segments = sorted(row for pdf in totals for row in pdf.to_numpy().tolist())
    opening_rows = []
    for _, batch_id, segment_id, delta, max_running_delta in segments:
        opening_rows.append((*card, batch_id, segment_id, balance, peak))
        balance, peak = balance + delta, max(peak, balance + max_running_delta)
    state.update((balance, peak))
    yield pd.DataFrame(opening_rows, columns=_OPENING_COLUMNS, dtype=object)
