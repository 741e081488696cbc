"""CSV snapshots, samples and row-count manifests of the raw tables.

CSV is how downstream tools receive the tables, so the export follows their
conventions: a header row, null as an empty field, nullable integer ids with a
decimal point (``7.0``), booleans as ``True``/``False``, timestamps as
``YYYY-MM-DD HH:MM:SS.ffffff+00:00`` and text quoted with doubled quotes. The
loader reads every field as text and converts it under the declared schema,
so a value that does not parse is reported as a bad row instead of silently
turning into null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, TimestampType

from cartpulse.operators.shape import dealt
from cartpulse.session import job_dir
from cartpulse.sources.tables import MAIN_TIMESTAMP, REQUIRED_COLUMNS, TABLE_NAMES, key_of, read_table, schema_of

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the reader reports for a quoted empty field, so that empty text isn't taken for null.
EMPTY_TEXT = "\u0001empty\u0001"
# Text may hold line breaks, so a file can't be split among readers. Large tables come as many files instead.
ROWS_PER_FILE = 100_000
TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _is_nullable_id(table: str, column: str, dtype) -> bool:
    return isinstance(dtype, (LongType, IntegerType)) and column.endswith("_id") \
        and column not in REQUIRED_COLUMNS[table]


def to_csv_text(df: DataFrame, table: str) -> DataFrame:
    """Render every column as the text a CSV consumer expects (null stays null)."""
    cols = []
    for f in schema_of(table).fields:
        c = F.col(f.name)
        if _is_nullable_id(table, f.name, f.dataType):
            text = F.concat(c.cast("string"), F.lit(".0"))
        elif isinstance(f.dataType, BooleanType):
            text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, TimestampType):
            text = F.concat(F.date_format(c, TS_TEXT), F.lit("+00:00"))
        else:
            text = c.cast("string")
        cols.append(text.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, table: str, path: str) -> None:
    to_csv_text(df, table).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _parse(text: Column, dtype) -> Column:
    """Typed value of a CSV field; null when the text does not convert."""
    if isinstance(dtype, (LongType, IntegerType)):
        whole = F.regexp_replace(text, r"\.0+$", "")
        return F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole.try_cast(dtype))
    if isinstance(dtype, BooleanType):
        return F.when(F.lower(text) == "true", F.lit(True)).when(F.lower(text) == "false", F.lit(False))
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(F.regexp_replace(text, r"\+00:00$", ""), F.lit(TS_TEXT))
    if isinstance(dtype, (DecimalType, DateType)):
        return text.try_cast(dtype)
    if isinstance(dtype, StringType):
        return F.when(text == EMPTY_TEXT, F.lit("")).otherwise(text)
    return text.try_cast(dtype)


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a CSV snapshot under the declared schema; adds ``_bad`` for rows that do not parse."""
    schema = schema_of(table)
    text_schema = ", ".join(f"`{f.name}` STRING" for f in schema.fields) + ", `_corrupt` STRING"
    raw = (spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_TEXT).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt").schema(text_schema).csv(path))
    typed = [_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    failed = [F.col(f.name).isNotNull() & _parse(F.col(f.name), f.dataType).isNull() for f in schema.fields]
    bad = F.col("_corrupt").isNotNull() | reduce(lambda a, b: a | b, failed)
    return raw.select(*typed, bad.alias("_bad"))


def csv_snapshot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every table as header CSV and load it back under the declared schemas.

    Per table: rows loaded, loaded rows equal to a source row (multiset
    intersection, nulls equal), and rows that could not be read.
    """
    out_dir = out_dir or job_dir(spark, "csv_snapshot", data_dir)
    frames = []
    for table in TABLE_NAMES:
        path = f"{out_dir}/{table}"
        src = read_table(spark, data_dir, table)
        write_csv(src, table, path)
        frames.append(multiset_overlap(read_csv(spark, table, path), src)
                      .select(F.lit(table).alias("table_name"), "rows_loaded", "rows_equal", "bad_rows"))
    return reduce(DataFrame.unionByName, frames)


def multiset_overlap(loaded: DataFrame, source: DataFrame) -> DataFrame:
    """One row: readable rows of ``loaded``, how many of them match a source row as
    multisets, and unreadable rows (``loaded._bad``).

    Both sides are grouped together by all their columns (nulls equal to nulls) in
    one aggregation, so the loaded files are parsed once; each distinct row
    contributes min(readable copies loaded, copies in the source).
    """
    cols = source.columns
    tagged = (loaded.select(*cols, F.when(F.col("_bad"), 0).otherwise(1).alias("_l"),
                            F.col("_bad").cast("int").alias("_b"), F.lit(0).alias("_s"))
              .unionByName(source.select(*cols, F.lit(0).alias("_l"), F.lit(0).alias("_b"), F.lit(1).alias("_s"))))
    per = dealt(tagged, 2 * source.count(), *cols).groupBy(*cols).agg(F.sum("_l").alias("l"), F.sum("_s").alias("s"), F.sum("_b").alias("b"))
    return per.agg(F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                   F.coalesce(F.sum(F.least("l", "s")), F.lit(0)).cast("bigint").alias("rows_equal"),
                   F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bad_rows"))


# Sample sizes: rows with the smallest keys per table.
SAMPLE_ROWS = {name: 100 for name in TABLE_NAMES} | {"stores": 20, "products": 20}


def smallest_keys(rows: DataFrame, key: str, n: int) -> list:
    """The ``n`` smallest distinct values of ``key``. Every task returns its first few rows, so nothing is shuffled."""
    take = 2 * n
    while True:
        first = [r[0] for r in rows.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(take).collect()]
        if len(set(first)) >= n or len(first) < take:
            return sorted(set(first))[:n]
        take *= 4


def sample_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a CSV sample of every table (the rows with the smallest keys; repeated
    event rows once) and report rows written and the key bounds of each sample.

    ``orderBy(key).limit(n)`` runs as a per-task top-n followed by a merge, so no
    task ever sorts a whole table.
    """
    out_dir = out_dir or job_dir(spark, "samples", data_dir)
    frames = []
    for table in TABLE_NAMES:
        key = key_of(table)
        src = read_table(spark, data_dir, table)
        if table == "app_events":  # repeated rows count once, and only the sample's own rows are compared
            keys = smallest_keys(src, key, SAMPLE_ROWS[table])
            src = src.where(F.col(key) <= keys[-1]).dropDuplicates() if keys else src
        sample = src.orderBy(F.col(key).asc_nulls_last(), *[F.col(c) for c in src.columns[1:]]) \
            .limit(SAMPLE_ROWS[table])
        write_csv(sample.coalesce(1), table, f"{out_dir}/{table}")
        back = read_csv(spark, table, f"{out_dir}/{table}")
        frames.append(back.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_written"),
                               F.min(key).alias("min_key"), F.max(key).alias("max_key")))
    return reduce(DataFrame.unionByName, frames).select(
        "table_name", "rows_written", F.col("min_key").cast("bigint"), F.col("max_key").cast("bigint"))


def manifest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows (repeats included), distinct first-column values, main-time bounds."""
    frames = []
    for table in TABLE_NAMES:
        df = read_table(spark, data_dir, table)
        ts = MAIN_TIMESTAMP[table]
        lo = F.min(ts) if ts else F.lit(None).cast("timestamp")
        hi = F.max(ts) if ts else F.lit(None).cast("timestamp")
        frames.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                             F.countDistinct(key_of(table)).alias("distinct_keys"),
                             lo.alias("min_time"), hi.alias("max_time")))
    return reduce(DataFrame.unionByName, frames)


def row_count_manifest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count rows and distinct keys of every table and write the manifest as JSON.

    Pass a path next to the tables as ``out_path`` where the data folder may be written; by default the manifest
    goes to the shared job folder.
    """
    out_path = out_path or job_dir(spark, "manifest", data_dir)
    manifest = manifest_rows(spark, data_dir)
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    manifest.coalesce(1).write.mode("overwrite").option("timestampFormat", ts_format).json(out_path)
    return spark.read.option("timestampFormat", ts_format).schema("table_name string, row_count bigint, distinct_keys bigint, min_time timestamp, "
                             "max_time timestamp").json(out_path)


ROW_COUNT_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(DISTINCT {key_of(t)}) AS distinct_keys, "
    + (f"min({MAIN_TIMESTAMP[t]}) AS min_time, max({MAIN_TIMESTAMP[t]}) AS max_time FROM {t}" if MAIN_TIMESTAMP[t]
       else f"NULL::TIMESTAMPTZ AS min_time, NULL::TIMESTAMPTZ AS max_time FROM {t}")
    for t in TABLE_NAMES)
