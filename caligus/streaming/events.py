"""Admission as a stream of events, with the waiting submissions held in stream state.

Each submission gives one row, appended when it is settled: ``admitted`` once every poll up to the first
listing of its index must have come in, or ``expired`` when nothing of it was listed for a given time and there is
no index. Timers run on the time of listing, so a restart or another division into micro-batches changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caligus import session
from caligus.functions.names import INDEX_FILE
from caligus.operators.objects import valid_objects
from caligus.operators.stores import read_store
from caligus.streaming.listing import LISTING_GLOB, listing_stream

EVENTS = "uuid string, event string, at timestamp, files array<string>"
#: Files with their first listing, the first listing of the index, the last of anything, and whether the row was given.
STATE = "files array<string>, listed array<long>, admitted long, last long, settled boolean"


def settle(wait_ms: int):
    """The function that keeps one submission's state and gives its row; times are milliseconds."""
    def run(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        files, listed, admitted, last, settled = state.get if state.exists else ([], [], None, 0, False)
        first = dict(zip(files, listed))
        if state.hasTimedOut:
            if settled or admitted is None:
                state.remove()
            else:
                state.update(([], [], admitted, last, True))
                state.setTimeoutTimestamp(max(last + wait_ms, state.getCurrentWatermarkMs() + 1))
            if not settled:
                own = sorted(f for f, t in first.items() if admitted is None or t <= admitted)
                yield pd.DataFrame({"uuid": [key[0]], "event": ["expired" if admitted is None else "admitted"],
                                    "at": [pd.Timestamp(last if admitted is None else admitted, unit="ms")], "files": [own]})
            return
        for pdf in batches:
            for file, at in zip(pdf["file"], pdf["ms"].tolist()):
                last = max(last, at)
                if file == INDEX_FILE:
                    admitted = at if admitted is None else min(at, admitted)
                elif not settled:
                    first[file] = min(at, first.get(file, at))
        state.update((list(first), list(first.values()), admitted, last, settled))
        due = last + wait_ms if settled or admitted is None else admitted
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs()) + 1)

    return run


def admission_events(listing: DataFrame, ledger: DataFrame, delay: timedelta, wait: timedelta) -> DataFrame:
    """Rows (uuid, event, at, files) for a stream of polls.

    ``delay`` is how late a poll's rows may arrive; later ones are ignored. A submission is forgotten when nothing of
    it was listed for ``wait``, so that state holds recent submissions only. Those in ``ledger`` give no row."""
    rows = valid_objects(listing).select("uuid", "file", "listed_at", F.unix_millis("listed_at").alias("ms"))
    rows = rows.join(ledger.select("uuid").distinct(), "uuid", "left_anti")
    rows = rows.withWatermark("listed_at", f"{int(delay.total_seconds())} seconds")
    return rows.groupBy("uuid").applyInPandasWithState(
        settle(int(wait.total_seconds() * 1000)), EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_admission_events(spark: SparkSession, folder: str, ledger: DataFrame, out_dir: str | None = None, checkpoint: str | None = None,
                         delay: timedelta = timedelta(hours=1), wait: timedelta = timedelta(days=14), glob: str = LISTING_GLOB,
                         max_files: int | None = None) -> DataFrame:
    """Drain the listing and return the events given so far; submissions of the last ``delay`` are still open."""
    out = out_dir or session.fresh_dir(spark, "admission_events")
    events = admission_events(listing_stream(spark, folder, glob, max_files), ledger, delay, wait)
    query = events.writeStream.format("parquet").outputMode("append").option("path", out).option(
        "checkpointLocation", checkpoint or out + "_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    given = read_store(spark, out)
    return spark.createDataFrame([], EVENTS) if given is None else given
