"""The load ledger: an append-only table of job events.

Each load appends rows ``(job_id, seq, logged_at, status, phase, dry_run,
message, detail)``, ``detail`` being JSON text. A job's state is a fold of
its rows, ordered by ``seq`` and never by clock time. Every aggregate in the
fold gives the same answer when a row arrives twice or late, so the same
fold serves a batch over the whole ledger and a streaming query over rows
as they arrive.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.sources.inventory import exclusion_reason
from lineforge.sources.storage import exists

LEDGER_SCHEMA = (
    "job_id bigint, seq int, logged_at timestamp, status string, phase string, "
    "dry_run boolean, message string, detail string"
)
JOB_STATE_SCHEMA = (
    "job_id bigint, kind string, dry_run boolean, started_at timestamp, status string, message string, "
    "phase string, finished_at timestamp, total_rows bigint, errors array<string>, events int"
)
JOB_STATE_COLUMNS = (
    "job_id", "kind", "dry_run", "started_at", "status", "message", "phase",
    "finished_at", "total_rows", "errors", "events",
)


def detail(path: str) -> Column:
    return F.get_json_object(F.col("detail"), f"$.{path}")


def _latest(value: Column, where: Column | None = None) -> Column:
    """Value of the highest-seq row (optionally among rows where ``where``)."""
    cond = value.isNotNull() if where is None else where
    return F.max(F.when(cond, F.struct(F.col("seq").alias("s"), value.alias("v"))))["v"]


def job_state_aggregates() -> list[Column]:
    first = F.col("seq") == 1
    return [
        F.max(F.when(first, detail("kind"))).alias("kind"),
        F.max(F.when(first, F.col("dry_run"))).alias("dry_run"),
        F.max(F.when(first, F.col("logged_at"))).alias("started_at"),
        _latest(F.col("status")).alias("status"),
        _latest(F.col("message")).alias("message"),
        _latest(F.col("phase"), F.lit(True)).alias("phase"),
        _latest(F.col("logged_at"), F.col("status").isin("completed", "failed")).alias("finished_at"),
        _latest(detail("total_rows").cast("bigint"), F.col("phase") == "done").alias("total_rows"),
        F.collect_set(F.when(F.col("phase") == "error", F.struct(F.col("seq").alias("s"), F.col("detail").alias("d")))).alias("_errors"),
        F.collect_set("seq").alias("_seqs"),
    ]


def finish_job_state(folded: DataFrame) -> DataFrame:
    return folded.select(
        "job_id", "kind", "dry_run", "started_at", "status", "message", "phase", "finished_at", "total_rows",
        F.transform(F.array_sort("_errors"), lambda e: e["d"]).alias("errors"),
        F.size("_seqs").cast("int").alias("events"),
    )


def job_status(events: DataFrame) -> DataFrame:
    """Each job's latest state: kind, dry run and start of its first row;
    status and message as the last non-NULL values; phase of the last row;
    finish time of the last completed or failed row; the total of the last
    'done' row; error details in order; the number of distinct events."""
    return finish_job_state(events.groupBy("job_id").agg(*job_state_aggregates()))


def recent_jobs(events: DataFrame, limit: int = 50, job_id: int | None = None) -> DataFrame:
    """The ``limit`` jobs with the highest ids, ranked from 1, or one job."""
    state = job_status(events)
    if job_id is not None:
        return state.filter(F.col("job_id") == job_id).select(
            "job_id", F.lit(1).alias("rank"), "status", "phase", "started_at", "finished_at"
        )
    top = state.orderBy(F.desc("job_id")).limit(limit)
    return top.select(
        "job_id",
        F.row_number().over(Window.orderBy(F.desc("job_id"))).cast("int").alias("rank"),
        "status", "phase", "started_at", "finished_at",
    )


def _job_kinds(events: DataFrame) -> DataFrame:
    return events.filter(F.col("seq") == 1).groupBy("job_id").agg(F.max(detail("kind")).alias("kind"))


def job_error_log(events: DataFrame) -> DataFrame:
    errors = events.filter(F.col("phase") == "error").dropDuplicates(["job_id", "seq"])
    return errors.join(_job_kinds(events), "job_id", "left").select(
        "job_id", "seq", "logged_at", "message",
        detail("file").alias("file"),
        detail("record_no").cast("bigint").alias("record_no"),
        "kind",
    )


def resume_points(events: DataFrame) -> DataFrame:
    """For each unfinished batch job: the plan ids still to load, in plan
    order, with the interrupted one (the first pending) marked."""
    ev = events.distinct()
    jobs = ev.groupBy("job_id").agg(
        F.max(F.when(F.col("seq") == 1, detail("kind"))).alias("kind"),
        F.count_if(F.col("phase") == "plan").alias("plans"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.min_by(F.when(F.col("phase") == "plan", detail("plan")), F.when(F.col("phase") == "plan", F.col("seq"))).alias("plan"),
    ).filter((F.col("kind") == "batch") & (F.col("plans") > 0) & (F.col("completed") == 0))
    planned = jobs.select(
        "job_id", F.posexplode(F.from_json("plan", "array<string>")).alias("pos", "id")
    ).groupBy("job_id", "id").agg((F.min("pos") + 1).cast("int").alias("plan_position"))
    done = ev.filter(F.col("phase") == "supplier_done").select("job_id", detail("supplier").alias("id")).distinct()
    pending = planned.join(done, ["job_id", "id"], "left_anti").filter(exclusion_reason(F.col("id")).isNull())
    w = Window.partitionBy("job_id")
    return pending.select(
        "job_id", "id", "plan_position", (F.col("plan_position") == F.min("plan_position").over(w)).alias("interrupted")
    )


def truncated_first(events: DataFrame, job_id: int) -> bool:
    """Whether a batch emptied all tables before its first supplier."""
    plans = events.filter((F.col("job_id") == job_id) & (F.col("phase") == "plan"))
    return plans.filter(detail("truncate_first") == "true").limit(1).count() > 0


def last_loaded(events: DataFrame) -> DataFrame:
    """When each supplier was last loaded: a 'supplier_done' row naming it,
    or the completion of a job that never failed and names it in its rows."""
    ev = events.distinct()
    done = ev.filter(F.col("phase") == "supplier_done").select(detail("supplier").alias("id"), "logged_at")
    jobs = ev.groupBy("job_id").agg(
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.max(F.when(F.col("status") == "completed", F.col("logged_at"))).alias("completed_at"),
    ).filter((F.col("failed") == 0) & F.col("completed_at").isNotNull())
    named = ev.select("job_id", detail("supplier").alias("id")).filter(F.col("id").isNotNull()).distinct()
    by_job = named.join(jobs, "job_id").select("id", F.col("completed_at").alias("logged_at"))
    return done.unionByName(by_job).groupBy("id").agg(F.max("logged_at").alias("last_loaded_at"))


class Ledger:
    """Appends job events to a Parquet ledger table.

    Events are buffered and appended together at phase boundaries (a job's
    start, its end, or an explicit :meth:`flush`), one small file each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._seq: dict[int, int] = {}
        self._pending: list[tuple] = []

    def flush(self) -> None:
        if self._pending:
            self.spark.createDataFrame(self._pending, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            self._pending = []

    def _next_job_id(self) -> int:
        return (self.events().agg(F.max("job_id")).first()[0] or 0) + 1

    def take_over(self, events: DataFrame) -> None:
        """Start this ledger with the rows of another one, unless it has rows."""
        if not exists(self.spark, self.path):
            events.select(*self.spark.createDataFrame([], LEDGER_SCHEMA).columns).distinct().coalesce(1).write.parquet(self.path)

    def reopen(self, job_id: int) -> None:
        """Continue a job that stopped: its next rows follow those it has."""
        self._seq[job_id] = self.events().filter(F.col("job_id") == job_id).agg(F.max("seq")).first()[0] or 0
        self.record(job_id, "start", status="running", message="job resumed")
        self.flush()

    def progress(self, job_id: int) -> tuple[set[str], int]:
        """The suppliers that a job has finished, and the rows it has loaded."""
        own = self.events().filter(F.col("job_id") == job_id).select("phase", detail("supplier").alias("supplier"), detail("rows").cast("bigint").alias("rows"))
        done = own.filter("phase = 'supplier_done'").select("supplier").distinct().collect()
        return {r.supplier for r in done}, own.filter("phase = 'load'").agg(F.sum("rows")).first()[0] or 0

    def start(self, kind: str, dry_run: bool = False, **details) -> int:
        job_id = self._next_job_id()
        self._seq[job_id] = 0
        self.record(job_id, "start", status="running", dry_run=dry_run, message="job created", kind=kind, **details)
        self.flush()
        return job_id

    def record(self, job_id: int, phase: str, status: str | None = None, message: str | None = None,
               dry_run: bool | None = None, **details) -> None:
        self._seq[job_id] = self._seq.get(job_id, 0) + 1
        row = (job_id, self._seq[job_id], dt.datetime.now(dt.timezone.utc), status, phase, dry_run, message,
               json.dumps(details, sort_keys=True, default=str))
        self._pending.append(row)

    def finish(self, job_id: int, total_rows: int | None = None, message: str = "done") -> None:
        self.record(job_id, "done", status="completed", message=message, total_rows=total_rows)
        self.flush()

    def fail(self, job_id: int, error: str, **details) -> None:
        self.record(job_id, "error", status="failed", message=error, **details)
        self.flush()

    def events(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
