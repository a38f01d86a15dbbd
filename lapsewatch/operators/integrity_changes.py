"""Integrity counts kept up from changes, without reading the stored tables again.

Every rule of the integrity report counts something per key: rows that share
an id, people of a missing household, documents of one person and type.  Each
batch of signed rows is turned into signed counts per key.  Only the keys it
touches are looked up among those of earlier batches, and the difference in
their violations is added to the report.  Kept counts hold ids and document types, no
other text.

A batch is one write, so it counts wholly or not at all, and a repeated batch
changes nothing.  Batches are committed one at a time, in any order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.quality import check_submissions, every_rule
from lapsewatch.sources import commits
from lapsewatch.sources import schemas as S
from lapsewatch.sources.tables import written

KEY = ["table_name", "rule", "id", "part"]
KEPT = ("table_name string, rule string, id long, part string, member long, "
        "copies long, parents long, violations long")
COUNTED_ONCE = [S.PERSONS_TABLE, S.SUBMISSIONS_TABLE]  # their repeated rows are copies
ROWS_PER_TASK = 250_000


def _spread(rows: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to ``tasks``, or to as many as their number needs.

    Counts take a few bytes a row when they move, but a hundred times as much while they
    are summed, so tasks that are cut by bytes would need ever more memory.
    """
    return rows.repartition(tasks or rows.count() // ROWS_PER_TASK + 1, *keys)


def signed_changes(after: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks and the reverse, with their signed number.

    Without ``before``, all rows are new.  The number is in column ``change``.
    """
    rows = after.withColumn("change", F.lit(1))
    if before is None:
        return rows
    gone = before.select(*after.columns).withColumn("change", F.lit(-1))
    changed = (_spread(rows.unionByName(gone), after.columns).groupBy(*after.columns)
               .agg(F.sum("change").alias("change")).where("change != 0"))
    return written(changed, "signed-changes")  # each rule reads them


def _counts(rows: DataFrame, table: str, rule: str, id_col: str, part: Column | None = None,
            member: str | None = None, copies: Column | None = None,
            parents: Column | None = None) -> DataFrame:
    """Signed rows as counts for one rule; rows that are ``parents`` are not counted themselves."""
    own = F.lit(0) if parents is not None else F.col("change") if copies is None else copies
    return rows.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(id_col).alias("id"),
        (F.lit(None) if part is None else part).cast("string").alias("part"),
        (F.lit(None) if member is None else F.col(member)).cast("long").alias("member"),
        own.cast("long").alias("copies"),
        (F.lit(0) if parents is None else parents).cast("long").alias("parents"))


def key_counts(contacts: DataFrame | None = None, persons: DataFrame | None = None,
               documents: DataFrame | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Signed counts per rule and key of changed rows, each with its ``change``.

    ``lines`` are raw form lines.
    """
    change, found = F.col("change"), []
    if contacts is not None:
        household = "household_contact_id"
        blanks = F.col("name").isNull().cast("int") + F.col("email").isNull().cast("int")
        found += [
            _counts(contacts.where("name IS NULL OR email IS NULL"), S.CONTACTS_TABLE, "not_null",
                    household, copies=change * blanks),
            _counts(contacts, S.CONTACTS_TABLE, "primary_key", household),
            _counts(contacts.dropna(subset=[household]), S.PERSONS_TABLE, "foreign_key", household,
                    parents=change)]
    if persons is not None:
        found += [
            _counts(persons.where("name IS NULL"), S.PERSONS_TABLE, "not_null", "personal_id"),
            _counts(persons, S.PERSONS_TABLE, "primary_key", "personal_id"),
            _counts(persons.dropna(subset=["household_contact_id"]), S.PERSONS_TABLE, "foreign_key",
                    "household_contact_id", member="personal_id"),
            _counts(persons.dropna(subset=["personal_id"]), S.DOCUMENTS_TABLE, "foreign_key",
                    "personal_id", parents=change)]
    if documents is not None:
        found += [
            _counts(documents, S.DOCUMENTS_TABLE, "primary_key", "document_id"),
            _counts(documents.dropna(subset=["personal_id"]), S.DOCUMENTS_TABLE, "foreign_key",
                    "personal_id"),
            _counts(documents.dropna(subset=["personal_id", "document_type"]), S.DOCUMENTS_TABLE,
                    "unique_document", "personal_id", part=F.col("document_type"))]
    if lines is not None:
        # A corrected line is gone in one version and new in another, which are checked apart.
        line = ["submission_id", "line_no"]
        for version in (lines.where("change > 0"), lines.where("change < 0")):
            copies = version.groupBy(*line).agg(F.sum("change").alias("change"))
            found.append(_counts(copies.join(check_submissions(version), line), S.SUBMISSIONS_TABLE,
                                 "submission", "submission_id", part=F.col("line_no")))
    member = [*KEY, "member"]
    found = written(reduce(DataFrame.unionByName, found), "found-keys")
    return (_spread(found, member).groupBy(*member)
            .agg(F.sum("copies").alias("copies"), F.sum("parents").alias("parents"))
            .where("copies != 0 OR parents != 0"))


def _violations(copies: Column, members: Column, parents: Column) -> Column:
    """Violations of one key from its counts."""
    rows = F.when(F.col("table_name").isin(COUNTED_ONCE), members).otherwise(copies)
    repeated = (copies > 1).cast("long")
    return (F.when(F.col("rule") == "unique_document", repeated)
            .when(F.col("rule") == "primary_key",
                  F.when(F.col("id").isNull(), (copies > 0).cast("long")).otherwise(repeated))
            .when(parents > 0, F.lit(0)).otherwise(rows))


def _kept(spark: SparkSession, store: str) -> DataFrame:
    paths = commits.committed_steps(spark, store, "changes-")
    return spark.read.schema(KEPT).parquet(*paths) if paths else spark.createDataFrame([], KEPT)


def commit_changes(spark: SparkSession, store: str, batch: str, **tables: DataFrame) -> bool:
    """Adds a batch of changed rows to the report; False if it was added before.

    ``tables`` are those of ``key_counts``.
    """
    name = f"changes-{batch}"
    if commits.committed(spark, store, name):
        return False
    new = written(key_counts(**tables), "key-counts")
    same = [F.col(f"kept.{c}").eqNullSafe(F.col(f"new.{c}")) for c in KEY]
    old = (_kept(spark, store).where("violations IS NULL").alias("kept")
           .join(new.select(*KEY).alias("new"), reduce(Column.__and__, same), "left_semi"))
    sides = (old.select(*KEY, "member", "copies", "parents", F.lit(1).alias("before"))
             .unionByName(new.withColumn("before", F.lit(0))))
    sides = written(sides, "count-sides")
    tasks = sides.count() // ROWS_PER_TASK + 1
    # Members are summed one by one first, so that a large household is spread over tasks.
    members = _spread(sides, [*KEY, "member"], tasks).groupBy(*KEY, "member").agg(*[
        F.sum(value).alias(f"{column}_{side}") for column in ("copies", "parents")
        for side, value in (("before", F.col(column) * F.col("before")), ("after", F.col(column)))])
    keys = _spread(members, KEY, tasks).groupBy(*KEY).agg(*[
        F.sum(value).alias(f"{column}_{side}") for side in ("before", "after") for column, value in (
            ("copies", F.col(f"copies_{side}")), ("parents", F.col(f"parents_{side}")),
            ("members", (F.col(f"copies_{side}") > 0).cast("long")))])
    before, after = (_violations(*[F.col(f"{c}_{side}") for c in ("copies", "members", "parents")])
                     for side in ("before", "after"))
    totals = keys.groupBy("table_name", "rule").agg(F.sum(after - before).alias("violations"))
    new.unionByName(totals, allowMissingColumns=True).write.parquet(commits.fresh(spark, store, name))
    return True


def report(spark: SparkSession, store: str) -> DataFrame:
    """The integrity report after all committed batches."""
    found = (_kept(spark, store).where("violations IS NOT NULL").groupBy("table_name", "rule")
             .agg(F.sum("violations").alias("violations")))
    return every_rule(found)
