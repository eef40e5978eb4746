"""Apply each micro-batch of a stream to a store exactly once.

The streams do not use watermarks: a newly tracked wallet backfills years of history, and duplicate
responses can arrive at any time. Because this state never expires, each stream keeps it in tables
alongside its output rather than in the executors' state stores.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import Table
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.store import Marks, Store, Write


@dataclass(frozen=True)
class Commit:
    """Commits a micro-batch's writes together with `marks`, which record its batch ID."""

    store: Store
    marks: Marks

    def __call__(self, *writes: Write, marks: Marks | None = None) -> None:
        self.store.commit(*writes, marks=(marks or {}) | self.marks)


@dataclass(frozen=True)
class Changes:
    """A feed of the rows that each commit writes to a table in another store.

    It lets a layer consume its upstream layer without seeing partial loads. The first batch is a
    full snapshot of the table, even if it contains only seed data.
    """

    store: Store
    table: Table

    def versions(self, folder: str) -> DataFrame:
        """Stream the store's versions, plus an initial version 0 kept in the consumer's `folder`."""
        files = HadoopFiles(self.store.spark)
        if not files.exists(f"{folder}/0.json"):
            files.create_text(f"{folder}/0.json", '{"version": 0}')
        commits_df = self.store.versions()
        return commits_df.union(
            self.store.spark.readStream.schema(commits_df.schema).json(folder)
        )

    def rows_of(self, versions_df: DataFrame) -> DataFrame:
        min_version, max_version = versions_df.agg(
            F.min("version"), F.max("version")
        ).first()
        if min_version == 0:
            return self.store.read(self.table, max_version)
        return self.store.written_between(self.table, min_version - 1, max_version)


# A streaming DataFrame (e.g. over a landing folder) or the change feed of a stored table.
Source = DataFrame | Changes


def apply_batches(
    source: Source,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Commit], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, commit)` for each uncommitted micro-batch.

    Spark replays the last batch after a restart. The batch ID is committed with the tables, so
    replays are detected and skipped. The checkpoint is kept inside the store so that it cannot be
    paired with another deployment's data.

    With an `interval` such as "10 minutes" the query keeps running; without one it stops after
    processing all available data.
    """
    is_change_feed = isinstance(source, Changes)
    if is_change_feed and source.store.root == store.root:
        raise ValueError("A stream that followed its own store would never catch up.")

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        last_batch_id = store.mark(name)
        if last_batch_id is None or batch_id > last_batch_id:
            process_batch(
                source.rows_of(batch_df) if is_change_feed else batch_df,
                Commit(store, {name: batch_id}),
            )

    stream_df = (
        source.versions(f"{store.root}/_streams/{name}-start")
        if is_change_feed
        else source
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    return writer.foreachBatch(process_if_new).trigger(**trigger).start()
