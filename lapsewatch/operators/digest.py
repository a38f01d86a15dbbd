"""Alert lines, per-recipient digests and the outbox.

Grouping is by the email address exactly as stored: households sharing an
address share one digest, while case or white-space variants get separate
ones.  A shared desk mailbox can receive a large share of all alerts, so a
digest is built in two aggregation steps: first per (address, block of 4096
document ids), where the lines of each block are sorted and joined, then per
address, where only the per-block pieces are concatenated in block order.
The sorting and formatting of a hot address is thus spread over many tasks
and the final step handles one short piece per block; the one unbounded
value left is the digest itself, which the message must carry whole.

Lines inside a message are in ascending ``document_id`` order, the same
order as the outbox's ``document_ids``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import rules as R
from lapsewatch.functions import text as X
from lapsewatch.operators.ordering import with_global_position, with_group_position

BLOCK_BITS = 12  # 4096 document ids per first-step group


def alert_lines(due: DataFrame, profile: str = R.FOUR_TIER) -> DataFrame:
    """Add the rendered ``line`` of each due row.

    Four-tier past-due rows use the expired wording; everything else uses
    the standard line.  ``line`` is NULL when the name or type is NULL.
    """
    name, dtype, exp, days = (F.col("name"), F.col("document_type"),
                              F.col("expiration_date"), F.col("days_left"))
    standard = X.alert_line(name, dtype, exp, days, F.col("urgency"))
    if profile == R.FOUR_TIER:
        line = F.when(days < 0, X.expired_line(name, dtype, exp, days)).otherwise(standard)
    else:
        line = standard
    return due.withColumn("line", line)


def digest_groups(lines: DataFrame) -> DataFrame:
    """One row per email with its message, ids, counts and flags.

    Input: rows with ``email``, ``document_id``, ``days_left`` and a
    non-NULL ``line``.  Output columns: ``email``, ``message``,
    ``document_ids`` (ascending), ``lines``, ``has_urgent``, ``severity``.
    """
    days = F.col("days_left")
    blocks = (
        lines.withColumn("block", F.shiftright(F.col("document_id"), BLOCK_BITS))
        .groupBy("email", "block")
        .agg(F.array_sort(F.collect_list(F.struct("document_id", "line"))).alias("items"),
             F.count(F.lit(1)).alias("lines"),
             F.max(days <= R.URGENT_DAYS).alias("has_urgent"),
             F.max(R.severity(days)).alias("severity"))
        .select("email", "block", "lines", "has_urgent", "severity",
                F.array_join(F.transform("items", lambda i: i["line"]), "\n").alias("text"),
                F.transform("items", lambda i: i["document_id"]).alias("ids"))
    )
    merged = blocks.groupBy("email").agg(
        F.array_sort(F.collect_list(F.struct("block", "text", "ids"))).alias("parts"),
        F.sum("lines").alias("lines"),
        F.max("has_urgent").alias("has_urgent"),
        F.max("severity").alias("severity"))
    return merged.select(
        "email",
        F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("message"),
        F.flatten(F.transform("parts", lambda p: p["ids"])).alias("document_ids"),
        F.col("lines").cast("bigint").alias("lines"),
        "has_urgent",
        F.col("severity").cast("int").alias("severity"))


def sendable(lines: DataFrame) -> DataFrame:
    """Rows that can go into a message: a rendered line and an address."""
    return lines.filter(F.col("line").isNotNull() & F.col("email").isNotNull())


def digests(due: DataFrame, profile: str = R.FOUR_TIER) -> DataFrame:
    """One digest per recipient address.

    Four-tier: ``email, message, lines, has_urgent, severity``; three-tier:
    ``email, message, lines, has_urgent``.
    """
    groups = digest_groups(sendable(alert_lines(due, profile)))
    cols = ["email", "message", "lines", "has_urgent"]
    if profile == R.FOUR_TIER:
        cols.append("severity")
    return groups.select(*cols)


def order_digests(digest_frame: DataFrame) -> DataFrame:
    """Digests numbered in sending order: ascending address, binary order."""
    return with_global_position(digest_frame, ["email"], "position").select(
        "position", *digest_frame.columns)


def outbox(groups: DataFrame, as_of, sender: str, profile: str = R.FOUR_TIER) -> DataFrame:
    """One message per recipient: id, run date, from, to, subject and body."""
    day = F.lit(R.run_date(as_of))
    subject = (X.subject_four_tier(F.col("severity")) if profile == R.FOUR_TIER
               else X.subject_three_tier(F.col("has_urgent")))
    return groups.select(
        X.message_id(day, F.col("email"), F.col("document_ids")).alias("message_id"),
        day.alias("as_of"), F.lit(sender).alias("sender"), "email",
        subject.alias("subject"), X.message_body(F.col("message")).alias("body"),
        "document_ids")


def outbox_pages(lines: DataFrame, as_of, sender: str, page_lines: int,
                 profile: str = R.FOUR_TIER) -> DataFrame:
    """Each recipient's digest as numbered messages of at most ``page_lines`` lines.

    Lines are numbered per address by a range sort, which spreads a large mailbox
    over many tasks, and no step holds more of it than one page.  Page ``k`` of
    ``n`` has the subject its own documents call for, marked ``(k/n)`` if ``n > 1``.
    """
    if page_lines < 1:
        raise ValueError("page_lines must be at least 1")
    day, days = F.lit(R.run_date(as_of)), F.col("days_left")
    numbered = with_group_position(
        lines.select("email", "document_id", "days_left", "line"), ["email"],
        ["document_id", "line"], "position", "long")
    pages = (numbered.withColumn("page", F.floor((F.col("position") - 1) / page_lines) + 1)
             .groupBy("email", "page")
             .agg(F.array_sort(F.collect_list(F.struct("document_id", "line"))).alias("items"),
                  F.max(days <= R.URGENT_DAYS).alias("has_urgent"),
                  F.max(R.severity(days)).alias("severity")))
    totals = numbered.groupBy("email").agg(
        F.ceil(F.max("position") / page_lines).alias("pages"))
    subject = (X.subject_four_tier(F.col("severity")) if profile == R.FOUR_TIER
               else X.subject_three_tier(F.col("has_urgent")))
    mark = F.when(F.col("pages") > 1, F.format_string(" (%d/%d)", "page", "pages"))
    ids = F.transform("items", lambda i: i["document_id"])
    text = F.array_join(F.transform("items", lambda i: i["line"]), "\n")
    return pages.join(totals, "email").select(
        X.message_id(day, F.concat_ws("\u0001", "email", F.col("page").cast("string")), ids)
        .alias("message_id"),
        day.alias("as_of"), F.lit(sender).alias("sender"), "email", "page", "pages",
        F.concat(subject, F.coalesce(mark, F.lit(""))).alias("subject"),
        X.message_body(text).alias("body"), F.size("items").cast("long").alias("lines"),
        ids.alias("document_ids"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect), run date 2024-06-01.  Message lines are in
# ascending document id order, as the operators above write them.

def _over_due(sql_due: str) -> str:
    return f"WITH due AS ({sql_due})\n"


def _lines_sql(sql_due: str, four_tier: bool) -> str:
    standard = ("name || ' - ' || document_type || ' (Expires: ' || strftime(expiration_date, "
                "'%Y-%m-%d') || ', ' || CAST(days_left AS VARCHAR) || ' days left' "
                "|| COALESCE(' ' || urgency, '') || ')'")
    expired = ("name || ' - ' || document_type || ' (Expired: ' || strftime(expiration_date, "
               "'%Y-%m-%d') || ', ' || CAST(-days_left AS VARCHAR) || ' days ago)'")
    line = f"CASE WHEN days_left < 0 THEN {expired} ELSE {standard} END" if four_tier \
        else standard
    return _over_due(sql_due) + f", lines AS (SELECT *, {line} AS line FROM due)\n"


def _digest_sql(sql_due: str, four_tier: bool) -> str:
    severity = (", CAST(max(CASE WHEN days_left < 0 THEN 2 WHEN days_left <= 30 THEN 1 ELSE 0 END)"
                " AS INTEGER) AS severity") if four_tier else ""
    return _lines_sql(sql_due, four_tier) + f"""
, groups AS (
  SELECT email, string_agg(line, chr(10) ORDER BY document_id) AS message,
         CAST(count(*) AS BIGINT) AS lines, bool_or(days_left <= 30) AS has_urgent{severity}
  FROM lines WHERE line IS NOT NULL AND email IS NOT NULL GROUP BY email)
"""


def expected_sql(sql_due_four: str, sql_due_three: str) -> dict[str, str]:
    """Expected-result SQL of the line and digest jobs, given the due-row SQL."""
    return {
        "alert_lines": _lines_sql(sql_due_four, True)
        + "SELECT document_id, email, days_left, line FROM lines",
        "alert_lines_three_tier": _lines_sql(sql_due_three, False)
        + "SELECT document_id, email, line FROM lines",
        "digests": _digest_sql(sql_due_four, True)
        + "SELECT email, message, lines, has_urgent, severity FROM groups",
        "digests_three_tier": _digest_sql(sql_due_three, False)
        + "SELECT email, message, lines, has_urgent FROM groups",
        "order_digests": _digest_sql(sql_due_three, False)
        + "SELECT CAST(row_number() OVER (ORDER BY email) AS INTEGER) AS position, "
          "email, message, lines, has_urgent FROM groups",
    }
