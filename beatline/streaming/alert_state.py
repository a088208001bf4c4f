"""Keyed state of the alert stream: trailing count, threshold and cooldown in one step.

Spark allows one ``applyInPandasWithState`` per query and no frame windows on
streams, so counting, breach detection and throttling share one state function
per district.  Its state holds

* ``pending``: times of events that are not yet final, with how many there are of each,
* ``recent``: the same for final events still inside the trailing window,
* ``last_alert``: time of the district's last emitted alert (null: never).

Events of one time need no order among themselves: with ``k`` earlier events in the
window they count ``k + 1, k + 2, ...``, and only the first of them above the threshold
can raise an alert.  The state thus grows with distinct times, not with events.

*Event-time mode* (the default) makes the result independent of micro-batch
boundaries and restarts.  An event becomes final once the watermark has passed
it: Spark drops later input at or behind the watermark, so nothing can still
sort before a final event.  Final times are taken in order; each one's count is a binary search over
``recent``.  An event-time
timeout on the newest pending event flushes a district that receives nothing
more, and the state is dropped once neither window nor cooldown can matter.

*Arrival mode* times each event by the wall clock of its micro-batch and takes
it at once, reproducing alerts as a processing-time source would raise them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

STATE_SCHEMA = "pending_t array<long>, pending_n array<long>, recent_t array<long>, recent_n array<long>, last_alert long"

OUTPUT_SCHEMA = "district string, _alert_us long, event_count long, threshold int, severity string"

_EMPTY = pd.DataFrame({"district": pd.Series([], dtype=object),
                       "_alert_us": pd.Series([], dtype="int64"),
                       "event_count": pd.Series([], dtype="int64"),
                       "threshold": pd.Series([], dtype="int32"),
                       "severity": pd.Series([], dtype=object)})


def _as_array(values) -> np.ndarray:
    return np.asarray([] if values is None else list(values), dtype="int64")


def _counted(times: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct times in order, each with the sum of its counts."""
    distinct, place = np.unique(times, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype("int64")


def make_alert_step(window_us: int, threshold: int, cooldown_us: int, severity: str = "HIGH",
                    arrival_clock: bool = False):
    """The state function for ``applyInPandasWithState`` grouped by district."""
    if cooldown_us <= 0:
        raise ValueError("a stream needs a cooldown above zero")

    def step(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        district = key[0]
        pend_t = pend_n = recent_t = recent_n = np.zeros(0, dtype="int64")
        last_alert = None
        if state.exists:
            *stored, last_alert = state.get
            pend_t, pend_n, recent_t, recent_n = map(_as_array, stored)
        # Taken together: pending times are sorted once, not with every batch of rows.
        if arrived := [pdf["_t"].to_numpy(dtype="int64") for pdf in batches]:
            times = np.concatenate(arrived)
            pend_t, pend_n = _counted(np.concatenate([pend_t, times]), np.concatenate([pend_n, np.ones_like(times)]))
        t, n = pend_t, pend_n

        if arrival_clock:
            ready = np.ones(len(t), dtype=bool)
            horizon = int(t.max()) if len(t) else None
        else:
            watermark_us = int(state.getCurrentWatermarkMs()) * 1000
            ready = t < watermark_us
            horizon = watermark_us
        done_t = t[ready]

        alerts_t, alerts_n = [], []
        if len(done_t):
            timeline, sizes = np.concatenate([recent_t, done_t]), np.concatenate([recent_n, n[ready]])
            through = np.concatenate([[0], np.cumsum(sizes)])
            starts = np.searchsorted(timeline, done_t - window_us, side="left")
            places = np.arange(len(recent_t), len(timeline))
            earlier = through[places] - through[starts]
            breach = np.nonzero(earlier + n[ready] > threshold)[0]
            breach_t = done_t[breach]
            # Jump from alert to alert: the next one is the first breach at least
            # one cooldown after the last, so the loop runs once per alert.
            j = 0 if last_alert is None else int(np.searchsorted(breach_t, last_alert + cooldown_us, "left"))
            while j < len(breach):
                last_alert = int(breach_t[j])
                alerts_t.append(last_alert)
                alerts_n.append(max(int(earlier[breach[j]]), threshold) + 1)
                j = int(np.searchsorted(breach_t, last_alert + cooldown_us, "left"))
            recent_t, recent_n = timeline, sizes
        if horizon is not None and len(recent_t):
            inside = recent_t >= horizon - window_us
            recent_t, recent_n = recent_t[inside], recent_n[inside]

        pend_t, pend_n = t[~ready], n[~ready]
        if arrival_clock:
            idle = False
        else:
            idle = (len(pend_t) == 0 and len(recent_t) == 0
                    and (last_alert is None or horizon - last_alert >= cooldown_us))
        if idle:
            state.remove()
        else:
            state.update((pend_t.tolist(), pend_n.tolist(), recent_t.tolist(), recent_n.tolist(), last_alert))
            if not arrival_clock:
                wake_us = [int(pend_t.max()) + 1] if len(pend_t) else []
                if len(recent_t):
                    wake_us.append(int(recent_t.max()) + window_us + 1)
                if last_alert is not None:
                    wake_us.append(last_alert + cooldown_us + 1)
                wake_ms = max(min(wake_us) // 1000 + 1, int(state.getCurrentWatermarkMs()) + 1)
                state.setTimeoutTimestamp(wake_ms)

        if alerts_t:
            yield pd.DataFrame({"district": [district] * len(alerts_t),
                                "_alert_us": np.asarray(alerts_t, dtype="int64"),
                                "event_count": np.asarray(alerts_n, dtype="int64"),
                                "threshold": np.full(len(alerts_t), threshold, dtype="int32"),
                                "severity": [severity] * len(alerts_t)})
        else:
            yield _EMPTY

    return step
