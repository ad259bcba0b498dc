"""The analyses as continuous Structured Streaming jobs.

Each ``*_run`` function starts the job over the landed table (or topic folder)
under ``base`` and returns a ``StreamRun`` naming its output folders.  By default
it drains the input once and, when ``close`` is set, closes it with the heartbeat
of ``runner``.  With ``every``, such as '30 seconds', the job goes on for good with
a micro-batch that often, and ``StreamRun.query`` is the running query; ``close``
then has no effect.  The plain functions of ``(spark, base)`` return the rows the
job appended, for comparison with the batch jobs.

Times are expected ascending: the watermark trails the greatest time seen by
1 ms, so an event at the greatest time is not late (the traffic job allows
10 s of disorder instead).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from streamsight.operators.reports import ITEM_LABELS, URL_LABELS, leaderboard_report
from streamsight.operators.windows import top_n_of_panes
from streamsight.plans.ingest import BEHAVIOR_COLUMNS, REJECT_COLUMNS, REQUEST_COLUMNS
from streamsight.plans.ingest import parse_access_lines, parse_behavior_lines
from streamsight.plans.orders import CREATE, DEADLINE_S, PAY, SUCCESS, TIMEOUT, split_outcomes
from streamsight.plans.traffic import URL_REPORT_LABEL_OFFSET_MS
from streamsight.schemas import LOGIN_EVENTS, ORDER_EVENTS, RAW_LINES, REQUESTS, USER_BEHAVIOR
from streamsight.sources.tables import table_path
from streamsight.streaming.runner import (
    StreamRun,
    after_watermark,
    folder_topic_stream,
    new_run,
    run_job,
    table_stream,
    text_file_stream,
    topic_stream,
    with_heartbeat,
)

# Given the same ``folder`` again, a job resumes from its checkpoint without loss
# or repeats; keep ``close`` off until no more input is to come.
ASCENDING_DELAY_MS = 1
ASCENDING_DELAY = f"{ASCENDING_DELAY_MS} millisecond"
#: What the item leaderboards read of an event.
VIEWED = StructType([f for f in USER_BEHAVIOR if f.name in ("item_id", "behavior", "ts")])

# The per-user state functions below run in Python workers; shipping this
# module's code with them means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# -- sliding-window leaderboards --------------------------------------------------

def _leaderboard_writer(spark: SparkSession, root: str, outs: dict[str, str], key: str, counted: Column, size_s: int, slide_s: int, n: int,
                        delay_ms: int, report: Callable[[DataFrame], DataFrame], late: list[int]) -> Callable[[DataFrame, int], None]:
    """Writes, per micro-batch, the leaderboards of the windows that end ``delay_ms`` before the greatest time seen.

    Between micro-batches the job keeps the counts of the panes (``slide_s`` seconds long) that open windows hold, in
    two folders that it fills in turn, and its clock: ``closed``, the end of the last window that has left, as a pane
    number, and ``late_rows``, how many rows missed a window.  A micro-batch that is replayed finds what it found before."""
    step, fan = slide_s * 1_000_000, size_s // slide_s
    if size_s % slide_s:
        raise ValueError("slide must divide size")

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = spark.read.parquet(f"{outs['clock']}/batch={batch_id - 1}").first().closed if batch_id else None
        pane = F.floor(F.unix_micros("ts") / F.lit(step)).cast("bigint")
        # Rows that aren't counted move the clock, so they make up one more group, without a pane.
        own = F.coalesce(counted & F.col("ts").isNotNull(), F.lit(False))
        panes = batch.groupBy(F.when(own, F.col(key)).alias(key), F.when(own, pane).alias("_pane")).agg(
            F.count(F.lit(1)).alias("cnt"), F.max(F.unix_micros("ts")).alias("latest"))
        if batch_id:
            kept = spark.read.parquet(f"{root}/panes-{(batch_id - 1) % 2}").select(key, "_pane", "cnt")
            panes = panes.unionByName(kept if closed is None else kept.where(F.col("_pane") + fan > closed), allowMissingColumns=True)
        panes.write.mode("overwrite").parquet(here := f"{root}/panes-{batch_id % 2}")
        held = spark.read.parquet(here)
        missed = F.when(F.col("latest").isNotNull() & (F.col("_pane") < F.lit(closed)), F.col("cnt"))
        latest, missing = held.agg(F.max("latest"), F.coalesce(F.sum(missed), F.lit(0))).first()
        ends = [end for end in (closed, None if latest is None else (latest - delay_ms * 1000) // step) if end is not None]
        now = max(ends, default=None)
        late.append(missing)

        due = F.lit(False) if now is None else F.col("_end") <= now
        if closed is not None:
            due &= F.col("_end") > closed
        top_n_of_panes(held.where(F.col("_pane").isNotNull()), key, fan, slide_s, n, due).write.mode("overwrite").parquet(main := f"{outs['main']}/batch={batch_id}")
        report(spark.read.parquet(main)).write.mode("overwrite").parquet(f"{outs['report']}/batch={batch_id}")
        spark.createDataFrame([(now, missing)], "closed long, late_rows long").coalesce(1).write.mode("overwrite").parquet(f"{outs['clock']}/batch={batch_id}")

    return write


def _hot_items_run(spark: SparkSession, kind: str, source: Callable[[str], DataFrame], size_s: int, slide_s: int,
                   n: int, close: bool, folder: str | None, every: str | None) -> StreamRun:
    """Leaderboards of the views in ``source``, which gives ``item_id, behavior, ts`` for the job's own folder."""
    root, outs, beat = new_run(spark, kind, ["main", "report", "clock"], folder)
    late: list[int] = []
    write = _leaderboard_writer(spark, root, outs, "item_id", F.col("behavior") == "pv", size_s, slide_s, n, ASCENDING_DELAY_MS,
                                lambda ranked: leaderboard_report(ranked, "item_id", ITEM_LABELS), late)
    run = run_job(spark, lambda: with_heartbeat(spark, source(root), VIEWED, beat), outs, f"{root}/checkpoint", None, (VIEWED, beat), close, every, write)
    run.dropped_late_rows = sum(late)
    return run


def hot_items_stream_run(spark: SparkSession, base: str, size_s: int = 3600, slide_s: int = 300,
                         n: int = 3, max_files_per_trigger: int | None = None,
                         close: bool = True, folder: str | None = None, every: str | None = None) -> StreamRun:
    """Top ``n`` viewed items per sliding window, each window appended once when complete.

    Outputs ``main`` (``window_end, rnk, item_id, cnt``), ``report`` (text
    leaderboards) and ``clock`` (per micro-batch, how many views missed a window).
    ``dropped_late_rows`` sums these up for a run that drains its input.
    """
    def events(root: str) -> DataFrame:
        return table_stream(spark, base, "user_behavior", USER_BEHAVIOR, max_files_per_trigger).select(*VIEWED.names)

    return _hot_items_run(spark, "hot-items-stream", events, size_s, slide_s, n, close, folder, every)


def hot_items_topic_stream_run(spark: SparkSession, topic: str, servers: str | None = None, starting: str = "latest",
                               size_s: int = 3600, slide_s: int = 300, n: int = 3,
                               max_files_per_trigger: int | None = None, close: bool = True,
                               folder: str | None = None, every: str | None = None) -> StreamRun:
    """The same leaderboards from the raw behavior lines of a ``topic``; malformed lines are dropped.

    ``topic`` is a Kafka topic on ``servers`` or, without them, a folder that stands in for one.  By default the job
    counts only lines that arrive after its first start; started again with the same ``folder``, it goes on where it
    stopped."""
    def events(root: str) -> DataFrame:
        lines = (topic_stream(spark, servers, topic, starting).select("value") if servers
                 else folder_topic_stream(spark, topic, RAW_LINES, f"{root}/start", starting, max_files_per_trigger).select("value"))
        return parse_behavior_lines(lines).where(F.col("reason").isNull()).select(*VIEWED.names)

    return _hot_items_run(spark, "hot-items-topic", events, size_s, slide_s, n, close, folder, every)


def hot_urls_stream_run(spark: SparkSession, base: str, size_s: int = 60, slide_s: int = 5, n: int = 5,
                        delay_s: int = 10, tz: str = "UTC", max_files_per_trigger: int | None = None,
                        close: bool = True, folder: str | None = None, every: str | None = None) -> StreamRun:
    """Top ``n`` GET URLs per sliding window of parsed access lines, ``delay_s`` of disorder allowed.

    Outputs ``main`` (``window_end, rnk, url, cnt``), ``report`` and ``clock``.
    """
    root, outs, beat = new_run(spark, "hot-urls-stream", ["main", "report", "clock"], folder)
    late: list[int] = []
    write = _leaderboard_writer(spark, root, outs, "url", F.col("method") == "GET", size_s, slide_s, n, delay_s * 1000,
                                lambda ranked: leaderboard_report(ranked, "url", URL_LABELS, label_offset_ms=URL_REPORT_LABEL_OFFSET_MS), late)

    def build() -> DataFrame:
        lines = table_stream(spark, base, "access_log", RAW_LINES, max_files_per_trigger)
        parsed = parse_access_lines(lines, tz=tz)
        return with_heartbeat(spark, parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS), REQUESTS, beat)

    run = run_job(spark, build, outs, f"{root}/checkpoint", None, (REQUESTS, beat), close, every, write)
    run.dropped_late_rows = sum(late)
    return run


# -- order outcomes -----------------------------------------------------------------

OUTCOME_OUTPUT = "create_event_id long, order_id long, status string, created_ts timestamp"


def _outcome_state_fn(within_s: int):
    within = within_s * 1_000_000

    def step(key, batches, state):
        mark, done, kept = state.getCurrentWatermarkMs() * 1000, [], []
        orders: dict[int, tuple[list, list]] = {}
        events = [tuple(e) for e in json.loads(state.get[0])] if state.exists else []
        for frame in batches:
            events += zip(frame["order_id"].tolist(), _micros(frame["ts"]), frame["event_id"].tolist(), (frame["event_type"] == CREATE).tolist())
        for order_id, us, event_id, made in events:
            orders.setdefault(order_id, ([], []))[made].append((us, event_id))
        for order_id, (paid, made) in orders.items():
            for at in made:
                if any(at < p and p[0] < at[0] + within for p in paid):
                    done.append((order_id, *at, SUCCESS))
                elif at[0] + within <= mark:
                    done.append((order_id, *at, TIMEOUT))
                else:
                    kept.append((order_id, *at, True))
            # A creation that is yet to come is newer than the watermark, and so is the payment that follows it.
            kept += [(order_id, *p, False) for p in paid if p[0] > mark]
        _keep(state, kept, [us + within * made for _, us, _, made in kept])
        if done:
            yield pd.DataFrame({
                "create_event_id": [event_id for _, _, event_id, _ in done],
                "order_id": [order_id for order_id, *_ in done],
                "status": [status for *_, status in done],
                "created_ts": pd.to_datetime([us for _, us, _, _ in done], unit="us"),
            })

    return step


def order_status_stream_run(spark: SparkSession, base: str, within_s: int = DEADLINE_S,
                            max_files_per_trigger: int | None = None, close: bool = True,
                            folder: str | None = None, slots: int = 256, every: str | None = None) -> StreamRun:
    """Successes (``main``) as soon as a payment is seen, timeouts (``timeouts``) once the
    watermark passes a creation's deadline; one row per creation.

    The state holds creations without an outcome and payments that a creation
    may still precede, so no more than the last ``within_s`` seconds of orders.
    Both outcomes come from it, so each creation leaves it once, whenever its
    events arrive.  Orders share ``slots`` states, as a state of its own for each
    costs more than the match; the number must stay the same over restarts.
    """
    root, outs, beat = new_run(spark, "order-status-stream", ["main", "timeouts"], folder)

    def build() -> DataFrame:
        events = with_heartbeat(spark, table_stream(spark, base, "order_events", ORDER_EVENTS,
                                                    max_files_per_trigger), ORDER_EVENTS, beat)
        distinct = events.withWatermark("ts", ASCENDING_DELAY).dropDuplicatesWithinWatermark(["event_id"])
        used = (distinct.where(after_watermark("ts", F.col("event_type").isin(CREATE, PAY)))
                .withColumn("slot", F.pmod(F.xxhash64("order_id"), F.lit(slots))))
        return used.groupBy("slot").applyInPandasWithState(
            _outcome_state_fn(within_s), OUTCOME_OUTPUT, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)

    return run_job(spark, build, outs, f"{root}/checkpoint", lambda b: dict(zip(outs, split_outcomes(b))), (ORDER_EVENTS, beat), close, every)


# -- sign-in alerts with per-user state ------------------------------------------------

BURST_OUTPUT = "user_id long, ip string, event_type string, ts timestamp, fail_count long"
PAIR_OUTPUT = ("user_id long, first_ip string, event_type string, first_ts timestamp, second_ts timestamp, "
               "first_event_id long, second_event_id long")
STATE_SCHEMA = "state string"


def _micros(ts: pd.Series) -> list[int]:
    return [int(v) for v in ts.astype("datetime64[us]").astype("int64")]


def _keep(state, saved: dict | list, times: list[int]) -> None:
    """Hold the state until the watermark passes the earliest of ``times`` (microseconds), or drop it."""
    if times:
        state.update((json.dumps(saved),))
        state.setTimeoutTimestamp(max(min(times) // 1000, state.getCurrentWatermarkMs()) + 1)
    elif state.exists:
        state.remove()


def _sliced(events: DataFrame, slice_s: int, past_s: int, ahead_s: int) -> DataFrame:
    """``events`` with the start of their time ``slice`` in microseconds.  Events up to ``past_s`` seconds past the end
    of a slice or ``ahead_s`` seconds ahead of its start are copied into it."""
    length = F.lit(slice_s * 1_000_000)

    def start(shift_s: int) -> Column:
        us = F.unix_micros("ts") + F.lit(shift_s * 1_000_000)
        return us - F.pmod(us, length)

    return events.withColumn("slice", F.explode(F.sequence(start(-past_s), start(ahead_s), length)))


def _slot_state_fn(advance: Callable, columns: list[str]):
    """State function of a slot, which holds the accounts' time slices that fall into it.

    Events wait until the watermark has passed them, as an earlier one could yet arrive.  ``advance`` takes what a slice
    keeps (None at first), its due events ``[us, event_id, event_type, ip]`` in time order, the watermark and the
    slice's start; it returns alerts, what to keep (None: nothing) and the times until which to keep it."""
    def step(key, batches, state):
        mark = state.getCurrentWatermarkMs() * 1000
        slices = {(user, start): (waiting, kept) for user, start, waiting, kept in (json.loads(state.get[0]) if state.exists else [])}
        for frame in batches:
            ips = frame["ip"].astype(object).where(frame["ip"].notna(), None)
            users = frame["user"].astype(object).where(frame["user"].notna(), None)
            for user, start, *event in zip(users, frame["slice"].tolist(), _micros(frame["ts"]), frame["event_id"].tolist(), frame["event_type"], ips):
                slices.setdefault((user, start), ([], None))[0].append(event)
        saved, times, rows = [], [], []
        for (user, start), (waiting, kept) in slices.items():
            waiting.sort(key=lambda e: (e[0], e[1]))
            due = sum(e[0] < mark for e in waiting)
            alerts, kept, until = advance(kept, waiting[:due], mark, start)
            rows += [(user, *alert) for alert in alerts]
            if until or due < len(waiting):
                saved.append((user, start, waiting[due:], kept))
                times += [e[0] for e in waiting[due:]] + until
        _keep(state, saved, times)
        if rows:
            found = pd.DataFrame(rows, columns=["user_id", *columns])
            found["user_id"] = pd.array([None if user is None else int(user) for user, *_ in rows], dtype="Int64")
            yield found.assign(**{c: pd.to_datetime(found[c], unit="us") for c in columns if c.endswith("ts")})

    return step


def _bursts(within_s: int, min_count: int, slice_s: int) -> Callable:
    within, length = within_s * 1_000_000, slice_s * 1_000_000

    def advance(kept, due, mark, start):
        recent, groups = kept or ([], {})
        for event in due:
            recent = [t for t in recent if t >= event[0] - within] + [event[0]]
            groups.setdefault(str(min(recent) + within), [event, 0])[1] += 1
        recent = [t for t in recent if t >= mark - within]
        flushed = [int(f) for f in sorted(groups, key=int) if int(f) < mark]
        alerts = [(f - within, groups.pop(str(f))) for f in flushed]
        # A burst belongs to the slice of the failure that began it.
        found = [(e[3], e[2], e[0], count) for began, (e, count) in alerts if count >= min_count and start <= began < start + length]
        return found, (recent, groups), [int(f) for f in groups] + [t + within for t in recent]

    return advance


def _pairs(within_s: int, slice_s: int) -> Callable:
    within, length = within_s * 1_000_000, slice_s * 1_000_000

    def advance(last, due, mark, start):
        found = []
        for event in due:
            own = start <= event[0] < start + length
            if own and last is not None and last[2] == event[2] == "fail" and event[0] - last[0] < within:
                found.append((last[3], "fail", last[0], event[0], last[1], event[1]))
            last = event
        if last is not None and last[0] + within < mark:
            last = None
        return found, last, [last[0] + within] if last else []

    return advance


def _alerts(events: DataFrame, slots: int, advance: Callable, output: str) -> DataFrame:
    """Alerts of ``advance`` over ``events`` with their ``slice``.  Slices share ``slots`` states, as a state of its own
    for each costs far more than the match."""
    slotted = events.select(F.pmod(F.xxhash64("user_id", "slice"), F.lit(slots)).alias("slot"), F.col("user_id").cast("string").alias("user"),
                            "slice", "ts", "event_id", "event_type", "ip")
    columns = [c.split()[0] for c in output.split(", ")][1:]
    return slotted.groupBy("slot").applyInPandasWithState(
        _slot_state_fn(advance, columns), output, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _login_events(spark: SparkSession, base: str, heartbeat: str, max_files_per_trigger: int | None) -> DataFrame:
    events = with_heartbeat(spark, table_stream(spark, base, "login_events", LOGIN_EVENTS,
                                                max_files_per_trigger), LOGIN_EVENTS, heartbeat)
    return events.withWatermark("ts", ASCENDING_DELAY).dropDuplicatesWithinWatermark(["event_id"])


def login_fail_burst_stream_run(spark: SparkSession, base: str, within_s: int = 2, min_count: int = 2,
                                max_files_per_trigger: int | None = None, close: bool = True,
                                folder: str | None = None, every: str | None = None, slice_s: int = 60,
                                slots: int = 256) -> StreamRun:
    """Burst alerts per user, each emitted once the watermark passes its flush time.

    The state (``applyInPandasWithState``) holds the failures of the last
    ``within_s`` seconds and the bursts still open, and an event-time timeout
    fires at the earliest open flush.  Users are cut into time slices of
    ``slice_s`` seconds, so that the events of an account under steady attack
    spread over many of the ``slots`` states; both must stay the same over restarts.
    """
    root, outs, beat = new_run(spark, "login-burst-stream", ["main"], folder)

    def build() -> DataFrame:
        events = _login_events(spark, base, beat, max_files_per_trigger)
        fails = events.where(after_watermark("ts", F.col("event_type") == "fail"))
        return _alerts(_sliced(fails, slice_s, within_s, within_s), slots, _bursts(within_s, min_count, slice_s), BURST_OUTPUT)

    return run_job(spark, build, outs, f"{root}/checkpoint", lambda b: {"main": b}, (LOGIN_EVENTS, beat), close, every)


def login_fail_consecutive_stream_run(spark: SparkSession, base: str, within_s: int = 2,
                                      max_files_per_trigger: int | None = None, close: bool = True,
                                      folder: str | None = None, every: str | None = None,
                                      slice_s: int = 60, slots: int = 256) -> StreamRun:
    """Pairs of adjacent failures under ``within_s`` apart, matched in time order across
    micro-batches; the state of a user and time slice holds the events that the watermark
    has not passed and the last one before them, for ``within_s`` seconds.  Slices of
    ``slice_s`` seconds spread a busy account over the ``slots`` states; both must stay the same over restarts."""
    root, outs, beat = new_run(spark, "login-pair-stream", ["main"], folder)

    def build() -> DataFrame:
        events = _login_events(spark, base, beat, max_files_per_trigger)
        real = events.where(after_watermark("ts", F.col("event_type").isNotNull()))
        return _alerts(_sliced(real, slice_s, 0, within_s), slots, _pairs(within_s, slice_s), PAIR_OUTPUT)

    return run_job(spark, build, outs, f"{root}/checkpoint", lambda b: {"main": b}, (LOGIN_EVENTS, beat), close, every)


# -- topic ingest -----------------------------------------------------------------------

def behavior_ingest_stream_run(spark: SparkSession, base: str, table: str | None = None,
                               quarantine: str | None = None, checkpoint: str | None = None,
                               servers: str | None = None, topic: str | None = None,
                               starting: str = "earliest",
                               max_files_per_trigger: int | None = None, every: str | None = None) -> StreamRun:
    """Append parsed behavior lines to ``table`` and rejected lines to ``quarantine``.

    Reads the ``behavior_lines`` folder under ``base`` as the topic, or the
    Kafka ``topic`` on ``servers`` when given, from its first record or, with
    ``starting='latest'``, from what arrives after the first start.
    Progress lives in ``checkpoint``; a restart with the same folders resumes
    where the last committed micro-batch ended, and a replayed micro-batch
    rewrites only its own folder, so every line lands in exactly one output once.
    """
    given = [table, quarantine, checkpoint]
    if any(given) and not all(given):
        raise ValueError("give table, quarantine and checkpoint together: a new checkpoint would overwrite old output")
    if all(given):
        outs = {"main": table, "quarantine": quarantine}
    else:
        root, outs, _ = new_run(spark, "behavior-ingest-stream", ["main", "quarantine"])
        checkpoint = f"{root}/checkpoint"
    if topic:
        raw = topic_stream(spark, servers, topic, starting)
        lines = raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("line_id"),
            F.concat_ws(":", F.col("topic"), F.col("partition").cast("string")).alias("source"), "value")
    elif starting == "earliest":
        lines = table_stream(spark, base, "behavior_lines", RAW_LINES, max_files_per_trigger)
    else:
        lines = folder_topic_stream(spark, table_path(base, "behavior_lines"), RAW_LINES, f"{checkpoint}-start", starting, max_files_per_trigger)

    def transform(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_behavior_lines(batch)
        return {"main": parsed.where(F.col("reason").isNull()).select(*BEHAVIOR_COLUMNS),
                "quarantine": parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)}

    return run_job(spark, lambda: lines, outs, checkpoint, transform, every=every)


LOADED_COLUMNS = ["load_no", "user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_files_load_run(spark: SparkSession, files: str, folder: str | None = None,
                            max_files_per_trigger: int | None = None, every: str | None = None) -> StreamRun:
    """Append the behavior lines of all text files in ``files`` that were not loaded before to the table ``main``.

    Started again with the same ``folder``, the job loads only files that are new since.  Every start numbers its rows
    with the next ``load_no``, from 1; a start without new files adds nothing.  Malformed lines go to ``quarantine``."""
    root, outs, _ = new_run(spark, "behavior-files", ["main", "quarantine"], folder)
    try:
        last = spark.read.schema("load_no int").parquet(outs["main"]).agg(F.max("load_no")).first()[0]
    except AnalysisException:  # the first load
        last = None
    number = F.lit((last or 0) + 1).alias("load_no")

    def transform(batch: DataFrame) -> dict[str, DataFrame]:
        parsed = parse_behavior_lines(batch).select(number, "*")
        return {"main": parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS),
                "quarantine": parsed.where(F.col("reason").isNotNull()).select("load_no", "value", "reason")}

    return run_job(spark, lambda: text_file_stream(spark, files, max_files_per_trigger), outs, f"{root}/checkpoint", transform, every=every)


# -- query entry points: (spark, base location of the tables) -> DataFrame ---------

def hot_items_stream(spark: SparkSession, base: str) -> DataFrame:
    return hot_items_stream_run(spark, base).read(spark)


def hot_urls_stream(spark: SparkSession, base: str) -> DataFrame:
    return hot_urls_stream_run(spark, base).read(spark)


def order_status_stream(spark: SparkSession, base: str) -> DataFrame:
    run = order_status_stream_run(spark, base)
    return run.read(spark, "main").unionByName(run.read(spark, "timeouts"))


def login_fail_burst_stream(spark: SparkSession, base: str) -> DataFrame:
    return login_fail_burst_stream_run(spark, base).read(spark)


def login_fail_consecutive_stream(spark: SparkSession, base: str) -> DataFrame:
    return login_fail_consecutive_stream_run(spark, base).read(spark)


def behavior_topic_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    return behavior_ingest_stream_run(spark, base).read(spark)


def behavior_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the raw behavior lines to a fresh topic folder; the records written."""
    from streamsight.sources import tables
    from streamsight.sources.topics import publish_lines

    root, outs, _ = new_run(spark, "behavior-topic", ["topic"])
    publish_lines(tables.behavior_lines(spark, base), target=outs["topic"])
    return spark.read.parquet(outs["topic"]).select("line_id", "value")
