"""The stored arrival audit: one row per audit key, replaced in place by later batches.

Rows are dealt into buckets by a hash of their key. A batch reads the buckets that its
keys fall into and rewrites those whose rows it changes; a redelivery that brings
nothing new rewrites none. Which batch wrote the present rows of each bucket is the
table's state. It is stored last, in the one of two places that doesn't hold the
latest state, so a batch that stops halfway leaves the table as it was, and trying it
again replaces what it had written. A batch whose state is stored changes nothing when
it is tried again.

Beside the audit, every batch leaves the number of files audited for each of its
notices, also if there are none. One writer at a time is assumed, as the stream is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatepulse.operators.arrivals import AUDIT_COLUMNS

#: Enough for some ten million objects; a larger table should begin with more.
BUCKETS = 32
AUDIT_SCHEMA = ", ".join(f"{c} {'long' if c == 'size_bytes' else 'string'}" for c in AUDIT_COLUMNS)
NOTICE_SCHEMA = "delivery_id long, files_audited long, batch_id long"
STATE_SCHEMA = "batch_id long, n_buckets int, written_by array<struct<bucket int, batch_id long>>"


@dataclass(frozen=True)
class State:
    """The last batch stored, the number of buckets and for each filled bucket the batch that wrote it."""

    batch_id: int = -1
    n_buckets: int = BUCKETS
    written_by: dict[int, int] = field(default_factory=dict)
    place: int = 1


class AuditStore:
    def __init__(self, spark: SparkSession, root: str, n_buckets: int = BUCKETS):
        self.spark, self.root, self.n_buckets = spark, root.rstrip("/"), n_buckets

    def state(self) -> State:
        """The latest stored state; a table keeps the number of buckets it began with."""
        found = [State(n_buckets=self.n_buckets)]
        for place in (0, 1):
            try:
                rows = self.spark.read.schema(STATE_SCHEMA).json(f"{self.root}/state/{place}")
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            found += [State(row.batch_id, row.n_buckets, dict(map(tuple, row.written_by)), place) for row in rows.collect()]
        return max(found, key=lambda state: state.batch_id)

    def _bucket(self, state: State) -> Column:
        return F.pmod(F.xxhash64("audit_key"), F.lit(state.n_buckets)).cast("int")

    def _rows(self, state: State, buckets=None) -> DataFrame:
        """Audit rows of some buckets, or of all."""
        wanted = state.written_by if buckets is None else buckets & state.written_by.keys()
        paths = [f"{self.root}/records/batch_id={state.written_by[b]}/bucket={b}" for b in sorted(wanted)]
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        """The audit table: one row per audit key."""
        return self._rows(self.state())

    def store_batch(self, batch_id: int, accepted: DataFrame, notices: DataFrame) -> None:
        """Upserts a batch's accepted records by ``audit_key`` and stores its notices' figures.

        ``accepted`` may repeat keys, with equal values; ``notices`` has ``delivery_id`` and ``files_audited``.
        """
        state = self.state()
        if state.batch_id >= batch_id:
            return
        notices.write.mode("overwrite").parquet(f"{self.root}/notices/batch_id={batch_id}")
        new = accepted.select(*AUDIT_COLUMNS).dropDuplicates(["audit_key"]).withColumn("bucket", self._bucket(state))
        met = {row.bucket for row in new.select("bucket").distinct().collect()}
        old = self._rows(state, met).withColumn("bucket", self._bucket(state))
        same = [new[c].eqNullSafe(old[c]) for c in AUDIT_COLUMNS]
        changed = [row.bucket for row in new.join(old, same, "left_anti").select("bucket").distinct().collect()]
        if changed:
            rows = old.join(new, "audit_key", "left_anti").unionByName(new).where(F.col("bucket").isin(changed))
            rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/records/batch_id={batch_id}")
        self._store_state(State(batch_id, state.n_buckets, state.written_by | dict.fromkeys(changed, batch_id), 1 - state.place))

    def _store_state(self, state: State) -> None:
        row = self.spark.createDataFrame([(state.batch_id, state.n_buckets, list(state.written_by.items()))], STATE_SCHEMA)
        row.coalesce(1).write.mode("overwrite").json(f"{self.root}/state/{state.place}")

    def files_audited(self) -> DataFrame:
        """One row per notice: batch_id, delivery_id, files_audited and the batch's total."""
        last = self.state().batch_id
        if last < 0:
            notices = self.spark.createDataFrame([], NOTICE_SCHEMA)
        else:
            notices = self.spark.read.schema(NOTICE_SCHEMA).parquet(f"{self.root}/notices").where(F.col("batch_id") <= last)
        totals = notices.groupBy("batch_id").agg(F.sum("files_audited").alias("batch_files_audited"))
        return notices.join(totals, "batch_id").select("batch_id", "delivery_id", "files_audited", "batch_files_audited")
