"""Cleaning, deduplication and accounting of landed records.

The stored tables have unique keys but Parquet enforces none, so the rules are
operators: a record is typed and validated first (invalid records never claim a
key), then the first valid record per key in landing order wins, then keys
already stored are removed with an anti join. All steps are set operations, so
a rerun over the same files appends nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterflow.functions import (decimal_comma, finite, parse_double, parse_integer, parse_local_time,
                                   parse_zoned_time)
from counterflow.schemas import DOUBLE_MEASURES, PROGRESS_COLUMNS, PROGRESS_KEY, PROGRESS_MEASURES
from counterflow.sources.archives import MISSING_MEMBER, READ, UNREADABLE

# ---------------------------------------------------------------- districts --


def conform_district_records(records: DataFrame, *kept: str) -> DataFrame:
    """Type the district fields and name the first failed check in ``reason``; columns named in ``kept`` stay.

    Valid rows have ``reason`` NULL. Checks, in order: no unknown header
    column; a non-empty name; integer count and code within 64 bits; a finite
    rate once its first ``,`` reads as ``.``; a local ISO time.
    """
    # Fields are parsed in a step of their own: the checks and the result then use the values, not the parsing again.
    parsed = records.select(
        "path", "record_no", "batch_id", "extra_columns", *kept,
        F.col("area_name_text").alias("area_name"),
        parse_integer("total_text").alias("total"),
        parse_double(decimal_comma("rate_text")).alias("_rate"),
        parse_integer("area_id_text").alias("area_id"),
        parse_local_time("observed_at_text").alias("observed_at"),
    )
    rate = finite("_rate")
    checks = [
        ("unknown column", F.size("extra_columns") > 0),
        ("missing area_name", F.col("area_name").isNull() | (F.col("area_name") == "")),
        ("bad total", F.col("total").isNull()),
        ("bad rate", rate.isNull()),
        ("bad area_id", F.col("area_id").isNull()),
        ("bad observed_at", F.col("observed_at").isNull()),
    ]
    reason = F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in checks])
    return parsed.select("path", "record_no", "batch_id", "area_name", "total", rate.alias("rate"), "area_id", "observed_at",
                         reason.alias("reason"), *kept)


VALID_DISTRICT_COLUMNS = ["path", "record_no", "batch_id", "area_name", "total", "rate", "area_id", "observed_at"]


def valid_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNull()).select(*VALID_DISTRICT_COLUMNS)


def rejected_rows(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reason").isNotNull()).select("path", "record_no", "batch_id", "reason")


def first_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the first row per ``keys`` by ``order`` (ascending, binary text order).

    Written as a ``min`` over a struct led by the order columns: an ordinary
    aggregate, combined map-side, so a key repeated by many archives never
    gathers all its rows in one task before the choice is made.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    return rows.groupBy(*keys).agg(first).select(*keys, "_first.*").select(*rows.columns)


def new_rows(incoming: DataFrame, stored: DataFrame, keys: list[str], range_column: str | None = None,
             stored_filter: Column | None = None) -> DataFrame:
    """Incoming rows whose key is not stored yet; a stored row is never revised.

    ``stored_filter`` (literal day ranges, for instance) cuts the stored side at
    the Parquet scan. Without it, ``range_column`` cuts the stored side to the
    incoming range with a scalar subquery, evaluated at run time as a filter
    before the shuffle. Either way only the overlapping slice of a large
    history is shuffled for the anti join.
    """
    stored_keys = stored.select(*keys)
    if stored_filter is not None:
        stored_keys = stored_keys.where(stored_filter)
    elif range_column:
        span = incoming.agg(F.struct(F.min(range_column).alias("low"), F.max(range_column).alias("high"))).scalar()
        stored_keys = stored_keys.where(F.col(range_column).between(span["low"], span["high"]))
    # An anti join ignores repeated keys on its right side, so no distinct is needed.
    return incoming.join(stored_keys, keys, "left_anti").select(*incoming.columns)


def loaded_keys(stored: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-null key values already stored (combined map-side before the shuffle)."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return stored.where(present).select(*keys).distinct()


def skip_loaded_batches(archives: DataFrame, loaded: DataFrame) -> DataFrame:
    """Archives whose batch id no stored row carries yet; a whole archive is skipped or read."""
    return archives.join(loaded.select("batch_id").distinct(), "batch_id", "left_anti")


def read_in_turn(landed: DataFrame, records: DataFrame, keys: list[str],
                 materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The archives that are read when each is loaded after those that landed before it.

    An archive is skipped once an earlier one of its batch id gave a row. ``landed`` has ``path``, ``batch_id`` and
    ``modified_at``; ``records`` are the valid records with keys not stored yet, with their archive's ``path``. Whether an
    archive is read depends on earlier ones only, so a choice that confirms itself is the right one: usually the first or
    second, however many archives come twice.
    """
    # Ids that rise in order of arrival are compared much faster than times and paths, once for every record.
    landed = materialize(landed.select("path", "batch_id", "modified_at").orderBy("modified_at", "path").select(
        "path", "batch_id", F.monotonically_increasing_id().alias("_arrival")))
    records = records.select("path", *keys)
    first = landed.groupBy("batch_id").agg(F.min("_arrival").alias("_last"))
    chosen = materialize(landed.join(first, "batch_id").where(F.col("_arrival") == F.col("_last")).select("path", "batch_id"))
    while True:
        arrivals = landed.join(chosen.select("path"), "path", "left_semi").select("path", "_arrival")
        giving = records.join(arrivals, "path").groupBy(*keys).agg(F.min("_arrival").alias("_arrival")).select("_arrival").distinct()
        last = landed.join(giving, "_arrival", "left_semi").groupBy("batch_id").agg(F.min("_arrival").alias("_last"))
        again = materialize(landed.join(last, "batch_id", "left").where(
            F.col("_last").isNull() | (F.col("_arrival") <= F.col("_last"))).select("path", "batch_id"))
        if again.count() == chosen.count() and again.join(chosen, "path", "left_anti").isEmpty():
            return chosen
        chosen = again


def stored_batches(stored: DataFrame) -> DataFrame:
    """Distinct batch ids of the stored snapshots (partial aggregation before the shuffle)."""
    return stored.where(F.col("batch_id").isNotNull()).select("batch_id").distinct()


def district_audit(listing: DataFrame, first_paths: DataFrame, loaded: DataFrame,
                   unpacked: DataFrame, conformed: DataFrame, appended: DataFrame) -> DataFrame:
    """One row per landed file: what a load did with it.

    ``status`` is ``ignored`` (not a ``*.zip`` or no batch id), ``skipped``
    (batch already stored, or not the first path of its batch), ``unreadable``,
    ``missing_member`` or ``read``. Read archives count their records,
    appended (``inserted``), rejected and duplicate records: the read status
    comes from each archive's status row, the counts from one aggregation over
    its conformed records.
    """
    per_path = (
        unpacked.where(F.col("record_no") == 0).select("path", F.col("status").alias("_read_status"))
        .join(conformed.groupBy("path").agg(
            F.count(F.lit(1)).alias("_records"),
            F.count_if(F.col("reason").isNotNull()).alias("_rejected")), "path", "left")
    )
    inserted = appended.groupBy("path").agg(F.count(F.lit(1)).alias("_inserted"))
    firsts = first_paths.select(F.col("first_path").alias("path"), F.lit(True).alias("_is_first"))
    done = loaded.select("batch_id", F.lit(True).alias("_loaded"))
    joined = (
        listing.join(firsts, "path", "left")
        .join(done, "batch_id", "left")
        .join(per_path, "path", "left")
        .join(inserted, "path", "left")
    )
    ignored = ~F.col("in_all") | F.col("batch_id").isNull()
    skipped = F.coalesce(F.col("_loaded"), F.lit(False)) | ~F.coalesce(F.col("_is_first"), F.lit(False))
    status = (F.when(ignored, "ignored").when(skipped, "skipped")
              .when(F.col("_read_status") == UNREADABLE, UNREADABLE)
              .when(F.col("_read_status") == MISSING_MEMBER, MISSING_MEMBER)
              .otherwise(READ))
    is_read = status == READ

    def count(c):
        return F.when(is_read, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

    return joined.select(
        "path", "batch_id", status.alias("status"),
        count("_records").alias("records"),
        count("_inserted").alias("inserted"),
        (count("_records") - count("_inserted") - count("_rejected")).alias("duplicates"),
        count("_rejected").alias("rejected"),
        (is_read & (count("_records") == 0)).alias("empty"),
    )


# ----------------------------------------------------------------- progress --


INTEGER_COLUMNS = [c for c in PROGRESS_COLUMNS
                   if c not in ("reported_at", "region_name") and c not in DOUBLE_MEASURES]
DECIMAL_COLUMNS = [c for c in PROGRESS_COLUMNS if c in DOUBLE_MEASURES]


def _any_unparsed(texts: Column, values: Column) -> Column:
    """True when some present text did not parse."""
    return F.exists(F.zip_with(texts, values, lambda t, v: t.isNotNull() & v.isNull()), lambda bad: bad)


def conform_progress_records(records: DataFrame) -> DataFrame:
    """Type every field; ``parse_ok`` is false when a present field does not parse.

    ``region_id`` and ``reported_at`` (an ISO time with offset) must be present.
    Empty fields are NULL and allowed elsewhere. The 61 numeric fields are
    parsed as two arrays with one lambda each, which keeps the generated code
    of this wide projection small.
    """
    int_texts = F.array(*[F.col(f"{c}_text") for c in INTEGER_COLUMNS])
    dec_texts = F.array(*[F.col(f"{c}_text") for c in DECIMAL_COLUMNS])
    parsed = records.select(
        "path", "record_no", "header_repaired", "region_id_text", "reported_at_text",
        F.col("region_name_text").alias("region_name"),
        parse_zoned_time("reported_at_text").alias("reported_at"),
        int_texts.alias("_int_texts"), F.transform(int_texts, parse_integer).alias("_ints"),
        dec_texts.alias("_dec_texts"), F.transform(F.transform(dec_texts, parse_double), finite).alias("_decs"),
    )
    typed = {"reported_at": F.col("reported_at"), "region_name": F.col("region_name")}
    typed.update({c: F.col("_ints")[i] for i, c in enumerate(INTEGER_COLUMNS)})
    typed.update({c: F.col("_decs")[i] for i, c in enumerate(DECIMAL_COLUMNS)})
    parse_ok = ~(_any_unparsed(F.col("_int_texts"), F.col("_ints"))
                 | _any_unparsed(F.col("_dec_texts"), F.col("_decs"))
                 | typed["region_id"].isNull() | typed["reported_at"].isNull())
    return parsed.select(
        "path", "record_no", "header_repaired", "region_id_text", "reported_at_text",
        *[typed[c].alias(c) for c in PROGRESS_COLUMNS],
        parse_ok.alias("parse_ok"),
    )


def _key_window(order: list[str]) -> Window:
    """Records of one key in landing order; records without a parsable key stand alone."""
    has_key = F.col("reported_at").isNotNull() & F.col("region_id").isNotNull()
    alone = F.when(~has_key, F.struct("path", "record_no"))
    return Window.partitionBy("reported_at", "region_id", alone).orderBy(*order)


def classify_progress_records(conformed: DataFrame, stored: DataFrame,
                              order: list[str] = ["path", "record_no"]) -> DataFrame:
    """Mark each record ``known`` (skipped unchecked), ``new`` or ``rejected``.

    A record is known when its key parses and is stored already or was taken
    by an earlier record (by ``order``). The earlier-record test is
    a rank over a window per key: a key's records are the few deliveries that
    repeat it, and the window keeps later filters from being pushed into the
    typing step, which is evaluated once.
    """
    has_key = F.col("reported_at").isNotNull() & F.col("region_id").isNotNull()
    ranked = conformed.withColumn("_rank", F.row_number().over(_key_window(order)))
    stored_keys = stored.select(*PROGRESS_KEY).distinct().withColumn("_stored", F.lit(True))
    joined = ranked.join(stored_keys, PROGRESS_KEY, "left")
    known = has_key & (F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_rank") > 1))
    outcome = F.when(known, "known").when(F.col("parse_ok"), "new").otherwise("rejected")
    return joined.withColumn("outcome", outcome).drop("_rank", "_stored")


def guarded_new_rows(classified: DataFrame) -> DataFrame:
    """The new rows in stored layout; evaluating it fails if any unknown record is unparsable.

    The check is a filter of the plan: a rejected record under a new key makes
    it raise an error, whichever columns are read, so no consumer can see a
    partial result.
    """
    pending = classified.where(F.col("outcome") != "known")
    message = F.concat(F.lit("unparsable progress record under a new key: "), F.col("path"),
                       F.lit(" record "), F.col("record_no").cast("string"))
    passed = F.when(F.col("outcome") == "new", F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return pending.where(passed).select(
        "path", "record_no", "reported_at", "region_id",
        *[c for c in PROGRESS_COLUMNS if c not in PROGRESS_KEY],
    )


def progress_long(rows: DataFrame) -> DataFrame:
    """One row per progress row and numeric measure, values as doubles."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in PROGRESS_MEASURES])
    return rows.select("reported_at", "region_id", "region_name", F.explode(cells).alias("_c")).select(
        "reported_at", "region_id", "region_name", "_c.measure", "_c.value")


def progress_audit(tokens: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per delivery: records, new, known and rejected rows, header flags."""
    status = tokens.where(F.col("record_no") == 0).select("path", "header_repaired")
    counts = classified.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("outcome") == "known").alias("known"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
    joined = status.join(counts, "path", "left")
    zero = F.lit(0).cast("bigint")
    records = F.coalesce(F.col("records"), zero)
    known = F.coalesce(F.col("known"), zero)
    rejected = F.coalesce(F.col("rejected"), zero)
    return joined.select(
        "path", records.alias("records"), (records - known - rejected).alias("new_rows"),
        known.alias("known"), rejected.alias("rejected"),
        (records == 0).alias("header_only"), F.col("header_repaired"),
    )


def redelivery_revisions(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Parsed records that differ from their key's reference row.

    The reference is the stored row, else the key's first parsed record. Values
    are compared null-safely and exactly; ``changed`` lists the differing
    columns in stored order.
    """
    values = [c for c in PROGRESS_COLUMNS if c not in PROGRESS_KEY]
    parsed = classified.where(F.col("parse_ok"))
    order = F.struct("path", "record_no")
    whole_key = (Window.partitionBy(*PROGRESS_KEY).orderBy("path", "record_no")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_first = parsed.select(
        "*",
        F.first(order).over(whole_key).alias("_first_at"),
        F.first(F.struct(*values)).over(whole_key).alias("_first"),
    )
    reference = stored.select(*PROGRESS_KEY, F.struct(*values).alias("_stored")).dropDuplicates(PROGRESS_KEY)
    joined = with_first.join(reference, PROGRESS_KEY, "left")
    has_stored = F.col("_stored").isNotNull()
    is_first = order == F.col("_first_at")
    reference_row = F.when(has_stored, F.col("_stored")).otherwise(F.col("_first"))
    differing = joined.where((has_stored | ~is_first) & ~F.struct(*values).eqNullSafe(reference_row))
    differing = differing.select("path", "record_no", "region_id", "reported_at", *values,
                                 reference_row.alias("_reference"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_reference.{c}")), F.lit(c)) for c in values]))
    return differing.select("path", "record_no", "region_id", "reported_at", changed.alias("changed"))
