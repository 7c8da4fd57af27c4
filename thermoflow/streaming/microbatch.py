"""Running streaming queries and carrying per-key state between micro-batches.

Stateless operators (tags, alerts, filters, projections) apply to a stream
unchanged and go to Spark's checkpointed file sink.

Keyed rolling operators must emit one row for *every* input row, which an
aggregation in update mode does not do, and analytic windows are not allowed
on streams.  :class:`MicroBatchJob` runs them inside ``foreachBatch``:

* each micro-batch is an ordinary DataFrame, so the same skew-safe batch
  operators run on it, JVM-side;
* the state each key needs to continue (its running maximum, first reading,
  sum or accumulator) is a small table
  written next to the output, and the next micro-batch reads it back as its
  initial state;
* every attempt at a micro-batch writes its outputs and states into a folder
  of its own (``.../batch=<id>/attempt=<uuid>``) and, once all are written,
  one commit row under ``commits/``.  Readers take, per batch, one
  committed attempt; an attempt that failed midway is never committed, and a
  retried batch writes the same rows again under another attempt, so nothing
  is ever deleted or counted twice.

Batch ids in one checkpoint are consecutive, so after a stop the query
resumes from its checkpoint with the state of its last committed batch.
Files of failed attempts and older state versions stay in place: they are
the job's history, and whoever runs the job decides when to remove
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoflow.session import run_dir

StateMap = Mapping[str, DataFrame | None]
Step = Callable[[DataFrame, StateMap], tuple[Mapping[str, DataFrame], Mapping[str, DataFrame]]]


class MicroBatchJob:
    """A ``foreachBatch`` handler with named outputs and carried state tables.

    ``step(batch, states)`` receives the micro-batch and, per state name, the
    table left by the previous batch (``None`` for the first batch).  It
    returns the outputs to write and the new state tables.  A state value may
    also be a function of the written outputs (read back from storage), for
    state derived from expensive outputs.  Outputs are Parquet unless
    ``formats`` names another format for them.

    Every output and state reads the micro-batch, which is stored meanwhile.
    Work that they share belongs in a function ``step.prepare``: if a step has
    it, the micro-batch goes through it before it is stored.
    """

    def __init__(self, root: str, step: Step, state_names=(), formats: Mapping[str, str] | None = None):
        self.root = root.rstrip("/")
        self.step = step
        self.state_names = tuple(state_names)
        self.formats = dict(formats or {})

    def output_path(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/commits"

    def chosen_attempts(self, spark: SparkSession) -> DataFrame | None:
        """One row per committed batch: ``batch, attempt`` of the committed attempt that readers take."""
        try:
            commits = spark.read.parquet(self.commit_path)
        except AnalysisException:
            return None
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _attempt_of(self, spark: SparkSession, batch_id: int) -> str:
        """The committed attempt of one batch that readers take, listing only that batch's commits.

        A long-running stream gains a commit folder per batch, so listing all
        of them for every micro-batch would cost more with every batch.
        """
        try:
            commits = spark.read.option("basePath", self.commit_path).parquet(f"{self.commit_path}/batch={batch_id}")
            row = commits.agg(F.min("attempt").alias("attempt")).first()
        except AnalysisException:
            row = None
        if row is None or row["attempt"] is None:
            raise RuntimeError(f"micro-batch {batch_id} has no committed attempt under {self.root}")
        return row["attempt"]

    def _previous(self, spark: SparkSession, batch_id: int) -> dict[str, DataFrame | None]:
        if batch_id == 0 or not self.state_names:
            return {n: None for n in self.state_names}
        attempt = self._attempt_of(spark, batch_id - 1)
        return {
            n: spark.read.parquet(f"{self.state_path(n)}/batch={batch_id - 1}/attempt={attempt}")
            for n in self.state_names
        }

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A letter first: partition discovery must never read an id as a number.
        attempt = f"a{uuid.uuid4().hex}"
        prepare = getattr(self.step, "prepare", None)
        batch = (prepare(batch) if prepare else batch).persist()
        try:
            outputs, states = self.step(batch, self._previous(spark, batch_id))
            written = {}
            for name, df in outputs.items():
                path = f"{self.output_path(name)}/batch={batch_id}/attempt={attempt}"
                df.write.format(self.formats.get(name, "parquet")).save(path)
                written[name] = path
            for name in self.state_names:
                state = states[name]
                if callable(state):
                    state = state({n: spark.read.parquet(p) for n, p in written.items()})
                state.write.parquet(f"{self.state_path(name)}/batch={batch_id}/attempt={attempt}")
            marker = spark.createDataFrame([(True,)], "committed boolean")
            marker.write.parquet(f"{self.commit_path}/batch={batch_id}/attempt={attempt}")
        finally:
            batch.unpersist()

    def read_output(self, spark: SparkSession, name: str) -> DataFrame:
        """Everything written to output ``name``: one committed attempt per micro-batch."""
        rows = spark.read.format(self.formats.get(name, "parquet")).load(self.output_path(name))
        chosen = self.chosen_attempts(spark)
        # One row per micro-batch: bounded by the number of batches run.
        return rows.join(F.broadcast(chosen), ["batch", "attempt"]).drop("batch", "attempt")

    def read_latest_state(self, spark: SparkSession, name: str) -> DataFrame:
        """The state table ``name`` as left by the last committed micro-batch."""
        last = self.chosen_attempts(spark).orderBy(F.col("batch").desc()).first()
        return spark.read.parquet(f"{self.state_path(name)}/batch={last['batch']}/attempt={last['attempt']}")


def start_batches(stream: DataFrame, job: MicroBatchJob, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` into ``job`` with its progress kept at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    partition_by=(),
) -> StreamingQuery:
    """Start ``stream`` into Spark's exactly-once file sink at ``path``."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Process everything the source has now, then stop; re-raise a failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a query once it has finished a micro-batch, whatever input is left; re-raise a failure."""
    while query.isActive and query.lastProgress is None:
        query.awaitTermination(0.1)
    query.stop()
    error = query.exception()
    if error is not None:
        raise error


def run_append(spark: SparkSession, stream: DataFrame, name: str, restarts: int = 0) -> DataFrame:
    """Run a stateless stream into the checkpointed file sink and read the result."""
    root = run_dir(spark, name)
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"
    for _ in range(restarts):
        stop_after_batch(start_append(stream, out, checkpoint))
    drain(start_append(stream, out, checkpoint))
    return spark.read.schema(stream.schema).parquet(out)


def run_job(spark: SparkSession, stream: DataFrame, job_step, name: str, states=("carry",), restarts: int = 0, formats=None):
    """Run a stateful stream through a :class:`MicroBatchJob`; return the job.

    ``restarts`` stops the query that many times after a micro-batch and
    resumes it from the same checkpoint, then drains the rest.
    """
    root = run_dir(spark, name)
    job = MicroBatchJob(root, job_step, states, formats)
    checkpoint = f"{root}/checkpoint"
    for _ in range(restarts):
        stop_after_batch(start_batches(stream, job, checkpoint))
    drain(start_batches(stream, job, checkpoint))
    return job
