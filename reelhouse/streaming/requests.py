"""Live watches over the title lookups: requests without an answer, and when to ask again.

Requests arrive in the order they were issued and responses in the order they landed, so
the event clock is the earlier of the two. Neither job depends on how the streams are cut
into batches or on which of them runs ahead. After a restart the clock goes on once both
have new rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from reelhouse.functions.responses import ERROR, classify, with_parsed_body
from reelhouse.functions.text import title_key
from reelhouse.session import job_dir
from reelhouse.sources.catalog import publish_folder
from reelhouse.sources.tables import read_table
from reelhouse.streaming.changelog import Changelog
from reelhouse.streaming.sources import run_to_end, table_stream

WAIT = "1 hour"
#: How far the event clock stays behind the newest row, so that rows of the same moment are never late.
SLACK = "1 second"
SECOND = 1_000_000
FIRST_DELAY, LONGEST_DELAY = 600 * SECOND, 86_400 * SECOND
QUOTA_USED_UP = 401


# --- requests without an answer --------------------------------------------------

def run_unanswered_requests(requests: DataFrame, responses: DataFrame, answers_path: str, checkpoint: str, wait: str = WAIT) -> None:
    """Match requests with the answers that land within `wait`.

    Every answer gives a row at once; a request without one gives a row with no
    response_id as soon as its wait is over. A request is forgotten then, and an answer
    once no request it could belong to is still to come.
    """
    asked = requests.select("request_id", "run_id", "request_title", "requested_at").withWatermark("requested_at", SLACK)
    answers = responses.where(F.col("body").isNotNull()).select(
        F.col("request_id").alias("answered_id"), "response_id", F.col("landed_at").alias("answered_at")).withWatermark("answered_at", SLACK)
    in_time = F.expr(f"answered_id = request_id AND answered_at >= requested_at AND answered_at <= requested_at + INTERVAL {wait}")
    matched = asked.join(answers, in_time, "left").drop("answered_id")
    run_to_end(matched.writeStream.outputMode("append").foreachBatch(Changelog(answers_path).write_batch)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def request_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Every request with its first answer in time, if it has one by now."""
    first = answers.where(F.col("response_id").isNotNull()).groupBy("request_id").agg(F.min(F.struct("answered_at", "response_id")).alias("first"))
    return requests.join(first, "request_id", "left").select(
        "request_id", "run_id", "request_title", "requested_at", F.col("first").isNotNull().alias("answered"),
        "first.response_id", "first.answered_at")


def stream_unanswered_requests(spark: SparkSession, tables_dir: str, wait: str = WAIT, work_dir: str | None = None) -> DataFrame:
    """Stream requests and responses and return whether each request got an answer in time.

    What the watch reports while it runs is published as `request_answers`.
    """
    root = work_dir or job_dir(spark, f"stream_unanswered_requests/{wait.replace(' ', '-')}", tables_dir)
    requests, responses = (table_stream(spark, tables_dir, name) for name in ("title_requests", "api_responses"))
    run_unanswered_requests(requests, responses, f"{root}/answers", f"{root}/checkpoint", wait)
    publish_folder(spark, f"{root}/answers", "request_answers")
    return request_answers(read_table(spark, tables_dir, "title_requests"), spark.read.parquet(f"{root}/answers"))


# --- when to ask again --------------------------------------------------------------

RETRY = "title_key string, failures long, last_failed_at long, retry_at long, due boolean"
RETRY_STATE = "success_at long, success_id long, failed_at array<long>, failed_ids array<long>, timer long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: The state store that keeps timers; Spark's default one cannot.
TIMER_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def retry_time(failures: int, last_failed_at: int) -> int:
    """Ten minutes after one failure, doubled by each further one, a day at most."""
    return last_failed_at + min(FIRST_DELAY << min(failures - 1, 20), LONGEST_DELAY)


class TitleRetries(StatefulProcessor):
    """One title's row when responses arrive, and again when its retry falls due; without failures left its times are 0.

    The state holds the last success, the failures after it and the timer set for the
    retry (0 if none), so responses may land in any order and twice. Times are
    microseconds, the timer's milliseconds.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.outcomes = handle.getValueState("outcomes", RETRY_STATE)

    def handleInputRows(self, key: tuple[str], rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        at, response, failed_at, failed_ids, timer = self.outcomes.get() or (-1 << 62, 0, (), (), 0)
        success, known = (at, response), set(zip(failed_at, failed_ids, strict=True))
        failures = set(known)
        for row in rows:
            outcome = (row.fetched_at, row.response_id)
            if row.failed:
                failures.add(outcome)
            else:
                success = max(success, outcome)
        failures = sorted(f for f in failures if f > success)
        last, retry, due, wake = 0, 0, False, 0
        if failures:
            last, retry = failures[-1][0], retry_time(len(failures), failures[-1][0])
            due = retry // 1000 <= timerValues.getCurrentWatermarkInMs()
            wake = 0 if due else retry // 1000
        if timer != wake:
            if timer:
                self.handle.deleteTimer(timer)
            if wake:
                self.handle.registerTimer(wake)
        self.outcomes.update((*success, [at for at, _ in failures], [response for _, response in failures], wake))
        if failures or known:
            yield Row(title_key=key[0], failures=len(failures), last_failed_at=last, retry_at=retry, due=due)

    def handleExpiredTimer(self, key: tuple[str], timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        *outcomes, failed_at, failed_ids, _ = self.outcomes.get()
        self.outcomes.update((*outcomes, failed_at, failed_ids, 0))
        yield Row(title_key=key[0], failures=len(failed_at), last_failed_at=failed_at[-1], retry_at=retry_time(len(failed_at), failed_at[-1]), due=True)

    def close(self) -> None:
        """Nothing is held open between batches."""


def retry_changes(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The stream of titles whose failures since their last success change or whose retry falls due."""
    titles = requests.where(F.col("request_title").isNotNull()).select("request_id", title_key(F.col("request_title")).alias("title_key")).where("title_key <> ''")
    parsed = with_parsed_body(responses.withWatermark("landed_at", SLACK))
    status, _ = classify(F.col("body"), F.col("transport_error"), text=F.col("_body_text"), v=F.col("_body"))
    failed = (status == ERROR) | F.coalesce(F.col("http_status") == QUOTA_USED_UP, F.lit(False))
    outcomes = parsed.select("request_id", "response_id", "landed_at", F.unix_micros("fetched_at").alias("fetched_at"), failed.alias("failed"))
    return outcomes.join(titles, "request_id").drop("request_id").groupBy("title_key").transformWithState(TitleRetries(), RETRY, "update", "eventTime")


def run_retry_schedule(responses: DataFrame, requests: DataFrame, changelog_path: str, checkpoint: str) -> None:
    """Keep every title's failures since its last success, and write its schedule whenever that changes or falls due."""
    changes = (retry_changes(responses, requests).writeStream.outputMode("update").foreachBatch(Changelog(changelog_path).write_batch)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    spark = responses.sparkSession
    store = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, TIMER_STORE)
    try:
        query = changes.start()
    finally:
        spark.conf.set(STATE_STORE, store)
    run_to_end(query)


def stream_retry_schedule(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream responses and return when to ask again for each title whose last lookup failed.

    Every change is published as `title_retries`; rows with `due` appear when a title's time has come.
    """
    root = work_dir or job_dir(spark, "stream_retry_schedule/timers", tables_dir)
    run_retry_schedule(table_stream(spark, tables_dir, "api_responses"), read_table(spark, tables_dir, "title_requests"), f"{root}/retries", f"{root}/checkpoint")
    publish_folder(spark, f"{root}/retries", "title_retries")
    current = Changelog(f"{root}/retries").current(spark, ["title_key"]).where("failures > 0")
    return current.select("title_key", "failures", F.timestamp_micros("last_failed_at").alias("last_failed_at"), F.timestamp_micros("retry_at").alias("retry_at"))
