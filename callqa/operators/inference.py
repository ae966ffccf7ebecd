"""Model inference over whole tables.

``infer`` sends one request per row to a model backend and returns every row with
the model's ``reply`` and any ``error``. It runs as ``mapInPandas``: each task
opens the backend once, sends rows in batches, retries failed requests, and keeps
a failed row (reply NULL, error set) instead of failing the job, unless asked to.

Backend contract: a picklable *factory*; calling it in a task returns a client, and
``client(tasks, requests)`` takes two equal-length lists of strings and returns one
``(reply, error)`` pair per request, in order. Real models plug in here; the
package ships an offline rule backend (``callqa.operators.offline``).

Replies are meant to be stored (see ``callqa.operators.replies``) so that reruns and
parser changes cost no model calls. A Spark task that is retried (for example after
a lost executor) sends its rows again; the reply store keys every request by a hash
of model, task and request, so a repeated request adds a reply attempt, not a
second call record.
"""

from __future__ import annotations

import hashlib
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Client = Callable[[list[str], list[str]], list[tuple[str | None, str | None]]]


class InferenceError(RuntimeError):
    """A request failed and the caller asked inference to stop on failure."""


def request_hash(task: str, request: str, model: str) -> str:
    """Stable key of a request, for the reply store."""
    return hashlib.sha256(f"{model}\x1f{task}\x1f{request}".encode()).hexdigest()


class _Pace:
    """Lets ``per_second`` requests start each second, over all threads of a task."""

    def __init__(self, per_second: float | None):
        self.gap, self.free_at, self.lock = 1 / per_second if per_second else 0.0, 0.0, threading.Lock()

    def wait(self, requests: int) -> None:
        with self.lock:
            start = max(time.monotonic(), self.free_at)
            self.free_at = start + requests * self.gap
        time.sleep(max(0.0, start - time.monotonic()))


class Sender:
    """An open client of one task that keeps the limits of ``infer``."""

    def __init__(self, factory: Callable[[], Client], batch_size: int = 32, max_retries: int = 2, fail_on_error: bool = False,
                 parallel: int = 1, per_second: float | None = None, first_wait: float = 0.0):
        self.client, self.pace, self.pool = factory(), _Pace(per_second), ThreadPoolExecutor(parallel)
        self.batch_size, self.max_retries, self.fail_on_error, self.first_wait = batch_size, max_retries, fail_on_error, first_wait

    def send(self, tasks, requests) -> list[tuple[str | None, str | None]]:
        """One (reply, error) per request, in order."""
        rows = list(zip(tasks, requests))
        parts = [rows[i:i + self.batch_size] for i in range(0, len(rows), self.batch_size)]
        return [answer for part in self.pool.map(self._answer, parts) for answer in part]

    def _answer(self, requests: list[tuple[str, str]]) -> list[tuple[str | None, str | None]]:
        answers: list = [(None, None)] * len(requests)
        pending = list(range(len(requests)))
        for attempt in range(self.max_retries + 1):
            if attempt:
                time.sleep(self.first_wait * 2 ** (attempt - 1))
            self.pace.wait(len(pending))
            try:
                out = self.client(*map(list, zip(*(requests[i] for i in pending))))
            except Exception as exc:
                out = [(None, f"{type(exc).__name__}: {exc}")] * len(pending)
            for i, one in zip(pending, out):
                answers[i] = one
            pending = [i for i in pending if answers[i][0] is None]
            if not pending:
                return answers
        if self.fail_on_error:
            raise InferenceError(f"{len(pending)} requests failed: {answers[pending[0]][1]}")
        return answers


def infer(df: DataFrame, task_col: str, request_col: str, factory: Callable[[], Client], **limits) -> DataFrame:
    """Every row of ``df`` with ``reply`` and ``error`` columns added.

    Each task keeps up to ``parallel`` calls of its client open at once (the client must then
    bear several threads), each with ``batch_size`` requests, and starts no more than
    ``per_second`` requests a second. Failed requests are sent again up to ``max_retries`` times,
    after ``first_wait`` seconds, then twice that, and so on; with ``fail_on_error`` the job fails
    if one still has no reply. For a limit over the whole job, divide it by the number of tasks
    that run at once. ``Sender`` states the defaults.

    Filters and projections belong before this call: Catalyst cannot push them
    through the Python stage. Mark the result for storage (write it) before reading
    it more than once, so each request is paid for once.
    """
    schema = T.StructType(df.schema.fields + [T.StructField("reply", T.StringType()),
                                               T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sender = Sender(factory, **limits)
        for pdf in batches:
            answers = sender.send(pdf[task_col].astype(object), pdf[request_col].astype(object))
            yield pdf.assign(reply=[r for r, _ in answers], error=[e for _, e in answers])

    return df.mapInPandas(run, schema)


def with_request_keys(df: DataFrame, task_col: str, request_col: str, model: str) -> DataFrame:
    """Add ``request_hash`` (sha-256 of model, task and request) for the reply store."""
    key = F.sha2(F.concat_ws("\x1f", F.lit(model), F.col(task_col), F.col(request_col)), 256)
    return df.withColumn("request_hash", key)


def missing_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Requests whose hash has no successful reply in the store: only these are sent."""
    done = store.where(F.col("reply").isNotNull()).select("request_hash").distinct()
    return requests.join(done, "request_hash", "left_anti")
