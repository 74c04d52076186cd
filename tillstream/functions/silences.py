"""Stateful function that detects inactivity gaps for one till. Times are epoch milliseconds.

This module runs on executors and therefore imports nothing from the package.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Each entry in "spells" is a session: a first and last sale time with no long gap in between.
STATE = "spells array<array<long>>, alerted boolean"
ALERTS = "store_id string, pos_id string, since long, resumed long, raised_at long"
_ALERT_COLUMNS = [column.split()[0] for column in ALERTS.split(",")]


def watch_till(
    till: tuple, sales: Iterable[pd.DataFrame], state: GroupState, silence: int
) -> Iterator[pd.DataFrame]:
    """Merge new sale intervals into the till's sessions and emit alerts for confirmed gaps.

    A gap is confirmed once the watermark is ``silence`` past its start, and closed once the
    watermark reaches its end. Sessions before a closed gap are then evicted from the state.
    """
    sessions, alerted = state.getOption or ([], False)
    if not state.hasTimedOut:
        for sales_pdf in sales:
            new_intervals = zip(sales_pdf["first"].tolist(), sales_pdf["last"].tolist())
            sessions = _merged([*sessions, *new_intervals], silence)

    watermark = state.getCurrentWatermarkMs()
    alerts = []
    while len(sessions) > 1 and sessions[1][0] <= watermark:
        alerts.append((*till, sessions.pop(0)[1], sessions[0][0], watermark))
        alerted = False
    gap_start = sessions[0][1]
    if not alerted and gap_start + silence <= watermark:
        alerts.append((*till, gap_start, None, watermark))
        alerted = True

    state.update((sessions, alerted))
    if not alerted:
        state.setTimeoutTimestamp(gap_start + silence)
    elif len(sessions) > 1:
        state.setTimeoutTimestamp(sessions[1][0])
    if alerts:
        yield pd.DataFrame(alerts, columns=_ALERT_COLUMNS, dtype=object)


def _merged(intervals: list, silence: int) -> list[list[int]]:
    sessions = []
    for start, end in sorted(map(tuple, intervals)):
        if sessions and start - sessions[-1][1] <= silence:
            sessions[-1][1] = max(sessions[-1][1], end)
        else:
            sessions.append([start, end])
    return sessions
