"""Viewer queue depth and playing state on the telemetry stream.

Telemetry arrives out of order and with retries.  The state of a session
holds its distinct events (seq, event_id, delta), so a retried event_id is
applied once.  When a micro-batch brings events, the session's depth and
playing values are recomputed from the earliest changed position on, and
those rows are emitted.  The sink keeps, per event, the row from the latest
micro-batch (see :func:`framestream.streaming.common.latest_versions`), so the
final table equals the batch result whatever the arrival order and batch
boundaries.  A session's state is as large as the session (viewer sessions
are finite); it stays in the state store after the session ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import framestream
from framestream.operators.playback import HIGH, LOW

cloudpickle.register_pickle_by_value(framestream)

OUTPUT_SCHEMA = "event_id BIGINT, session_id BIGINT, seq BIGINT, depth BIGINT, playing BOOLEAN"
STATE_SCHEMA = "seqs ARRAY<BIGINT>, ids ARRAY<BIGINT>, deltas ARRAY<BIGINT>"


def playing_states(depth: np.ndarray, low: int, high: int) -> np.ndarray:
    """Hysteresis: true above ``high``, false below ``low``, else unchanged;
    starts false."""
    out = np.empty(len(depth), dtype=bool)
    playing = False
    for i, d in enumerate(depth):
        if d > high:
            playing = True
        elif d < low:
            playing = False
        out[i] = playing
    return out


def _update(low: int, high: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        session = key[0]
        new = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            seqs, ids, deltas = state.get
            old = pd.DataFrame({"seq": seqs, "event_id": ids, "delta": deltas}, dtype="int64")
        else:
            old = pd.DataFrame({"seq": [], "event_id": [], "delta": []}, dtype="int64")
        fresh = new[~new["event_id"].isin(old["event_id"])].drop_duplicates("event_id")
        fresh = pd.DataFrame(
            {
                "seq": fresh["seq"].astype("int64"),
                "event_id": fresh["event_id"].astype("int64"),
                "delta": fresh["delta"].fillna(0).astype("int64"),
            }
        )
        if len(fresh):
            events = pd.concat([old, fresh], ignore_index=True).sort_values(["seq", "event_id"], kind="stable")
            events = events.reset_index(drop=True)
            depth = events["delta"].to_numpy().cumsum()
            playing = playing_states(depth, low, high)
            changed = events["event_id"].isin(fresh["event_id"]).to_numpy()
            first = int(np.argmax(changed))
            out = pd.DataFrame(
                {
                    "event_id": events["event_id"].to_numpy()[first:],
                    "session_id": np.int64(session),
                    "seq": events["seq"].to_numpy()[first:],
                    "depth": depth[first:],
                    "playing": playing[first:],
                }
            )
            state.update((events["seq"].tolist(), events["event_id"].tolist(), events["delta"].tolist()))
            yield out

    return update


def buffer_depth_stream(events: DataFrame, low: int = LOW, high: int = HIGH) -> DataFrame:
    """Per-event depth and playing updates of each viewer session."""
    prepared = events.select("session_id", "event_id", "seq", "delta")
    return prepared.groupBy("session_id").applyInPandasWithState(
        _update(int(low), int(high)),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
