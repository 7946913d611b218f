"""Streaming job that matches sent warnings with subsequent logins."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fallow.functions.times import just_after, start_of_day, month_of
from fallow.operators.activity import activity_summary, valid_logins
from fallow.operators.keyed import lookup, restrict_to_keys
from fallow.operators.timeline import with_logins_between
from fallow.session import run_concurrently
from fallow.sources.scratch import materialize
from fallow.sources.storage import MonthlyTable, UpsertTable
from fallow.sources.tables import Source, Tables
from fallow.streaming.job import StreamJob, build_foreach_batch_sink

VISITS_SCHEMA = {"entity_name": "string", "login_at": "timestamp_ntz"}
MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "entity_id": "bigint",
    "sent_at": "timestamp_ntz",
    "deadline": "date",
}
NAMED_MESSAGES_SCHEMA = {**MESSAGES_SCHEMA, "entity_name": "string"}
RESPONSES_SCHEMA = {
    "message_id": "bigint",
    "entity_id": "bigint",
    "deadline": "date",
    "answer_count": "bigint",
    "first_answer_at": "timestamp_ntz",
}


class NoticeResponsesJob(StreamJob):
    """Count the distinct login timestamps between each message's send time and its deadline.

    Either input may arrive first and arbitrarily late, so both are retained. They are stored in tables rather
    than in stream-stream join state, since that join would send a skewed entity name to a single task and pair
    each of its messages with each of its logins. A micro-batch recomputes only the messages it can affect,
    and reads only the relevant monthly partitions of logins and message deadlines.
    """

    name = "notice_responses"
    inputs = {"logins": tuple(VISITS_SCHEMA), "sent_notices": tuple(MESSAGES_SCHEMA)}

    def __init__(
        self, spark: SparkSession, source: Source, out_dir: str | None
    ) -> None:
        super().__init__(spark, out_dir)
        self._names = Tables(spark, source).entities.select("entity_id", "entity_name")
        self._visits = MonthlyTable(
            spark, f"{self.folder}/visits", VISITS_SCHEMA, "login_at"
        )
        self._messages = MonthlyTable(
            spark, f"{self.folder}/messages", NAMED_MESSAGES_SCHEMA, "deadline"
        )
        self._table = UpsertTable(
            spark, f"{self.folder}/table", RESPONSES_SCHEMA, ["message_id"]
        )

    def writers(
        self, logins: DataFrame, sent_notices: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        """Return a sink over the union of both streams, so that they advance together in one query."""
        visits = valid_logins(logins).select(*VISITS_SCHEMA)
        events = visits.unionByName(
            sent_notices.select(*MESSAGES_SCHEMA), allowMissingColumns=True
        )
        return {"table": build_foreach_batch_sink(events, self._table, self._store)}

    def _store(self, batch_id: int, events: DataFrame) -> None:
        new_visits = events.filter("message_id IS NULL")
        raw_messages = events.filter("message_id IS NOT NULL")
        new_messages = lookup(
            raw_messages.select(*MESSAGES_SCHEMA), self._names, "entity_id", "left"
        )
        run_concurrently(
            self.spark,
            partial(self._visits.append, batch_id, new_visits),
            partial(self._messages.append, batch_id, new_messages),
        )
        affected_messages = materialize(self._affected(batch_id))
        min_sent_month, max_deadline = affected_messages.agg(
            F.min(month_of("sent_at")), F.max("deadline")
        ).first()
        if min_sent_month is None:
            return
        visits = self._visits.read_months(
            lambda month: month.between(min_sent_month, max_deadline)
        )
        visits = restrict_to_keys(visits, affected_messages, "entity_name").distinct()
        responses = with_logins_between(
            affected_messages, visits, just_after("sent_at"), start_of_day("deadline")
        )
        renames = {"login_count": "answer_count", "first_login_at": "first_answer_at"}
        self._table.upsert(batch_id, responses.withColumnsRenamed(renames))

    def _affected(self, batch_id: int) -> DataFrame:
        """Return the batch's messages, plus earlier ones whose response window overlaps its logins for that entity."""
        batch_activity = materialize(activity_summary(self._visits.read(batch_id)))
        [min_login_month] = batch_activity.agg(
            F.min(month_of("first_login_at"))
        ).first()
        overlaps = (F.col("last_login_at") > F.col("sent_at")) & (
            F.col("first_login_at") < start_of_day("deadline")
        )
        overlapping_messages = lookup(
            self._messages.read_months(lambda month: month >= min_login_month),
            batch_activity,
            "entity_name",
        ).filter(overlaps)
        return (
            overlapping_messages.select(*NAMED_MESSAGES_SCHEMA)
            .union(self._messages.read(batch_id))
            .distinct()
        )

    def result(self) -> DataFrame:
        """Return ``message_id, entity_id, deadline, answer_count, first_answer_at``."""
        return self._table.read()


def stream_notice_responses(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Stream sent warnings and logins into a stored table of each message's responses before its deadline."""
    tables = Tables(spark, source)
    return NoticeResponsesJob(spark, tables, out_dir).backfill(tables)
