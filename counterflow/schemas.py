"""Column names and types of the stored tables.

Stored district snapshots (one row per district reading, unique on
``(area_id, observed_at)``)::

    area_name string, total bigint, rate double, area_id bigint,
    observed_at timestamp_ntz, batch_id string

Stored progress timeline (one row per region and report time, unique on
``(reported_at, region_id)``): ``reported_at`` (timestamp), ``region_id``,
``population``, ``region_name``, three totals with their per-100 shares, 48
age/sex/dose cohorts and 6 product/dose counts.
"""

from __future__ import annotations

from pyspark.sql import types as T

SNAPSHOT_COLUMNS = ["area_name", "total", "rate", "area_id", "observed_at", "batch_id"]
SNAPSHOT_KEY = ["area_id", "observed_at"]

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("area_name", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.StringType()),
])

# Age groups, sexes, dose numbers and vaccine products of the progress feed, in
# the order the stored columns use them.
AGE_GROUPS = ["0_24", "25_34", "35_44", "45_54", "55_64", "65_74", "75_84", "85_up"]
SEXES = ["m", "w", "d"]
DOSES = [1, 2]
PRODUCTS = ["biontechpfizer", "moderna", "astrazeneca"]

# Cohort columns are ordered by dose, then age, then sex; products by dose, then product.
COHORT_COLUMNS = [f"cohort_{age}_{sex}_{dose}" for dose in DOSES for age in AGE_GROUPS for sex in SEXES]
PRODUCT_COLUMNS = [f"product_{product}_{dose}" for dose in DOSES for product in PRODUCTS]

TOTAL_MEASURES = ["doses", "started", "completed"]
PCT_MEASURES = [f"{m}_pct" for m in TOTAL_MEASURES]

# The 61 numeric columns of the progress table, in stored order.
PROGRESS_MEASURES = (["population", "doses", "doses_pct", "started", "started_pct", "completed", "completed_pct"]
                     + COHORT_COLUMNS + PRODUCT_COLUMNS)
PROGRESS_COLUMNS = (["reported_at", "region_id", "population", "region_name",
                     "doses", "doses_pct", "started", "started_pct", "completed", "completed_pct"]
                    + COHORT_COLUMNS + PRODUCT_COLUMNS)
PROGRESS_KEY = ["reported_at", "region_id"]
# Everything except the key, in stored order.
PROGRESS_VALUE_COLUMNS = [c for c in PROGRESS_COLUMNS if c not in PROGRESS_KEY]
DOUBLE_MEASURES = set(PCT_MEASURES)

PROGRESS_SCHEMA = T.StructType(
    [T.StructField("reported_at", T.TimestampType()), T.StructField("region_id", T.LongType()),
     T.StructField("population", T.LongType()), T.StructField("region_name", T.StringType())]
    + [T.StructField(c, T.DoubleType() if c in DOUBLE_MEASURES else T.LongType())
       for c in PROGRESS_COLUMNS[4:]]
)

NATIONAL_REGION_ID = 10

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
