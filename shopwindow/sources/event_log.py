"""CSV event logs: read with a header under a fixed all-text schema.

``scan_event_log`` also recovers each line's position in the log (``line_no``)
without funnelling the log through one task: rows keep their order inside a
file split, so a line's number is the count of lines in earlier splits (a small
table, one row per split) plus its rank inside its own split.

A quoted field can hold line breaks, so a line may belong to the record before
it. Whether it does depends on the number of quotes before it being odd, which
is found in the same way: from each split's own count. So many tasks read one
large log, wherever its splits begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shopwindow.schemas import LOG_FIELDS, LOG_TEXT_SCHEMA
from shopwindow.session import materialize, path_exists

# A quoted empty field ("") is read as this marker and turned back into ''.
_QUOTED_EMPTY = "\u0000"

# Reading options: honour quotes and doubled quotes, an empty field is NULL
# (a quoted empty field is ''), keep white space, never infer types.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_log_options(multi_line: bool = True) -> dict[str, str]:
    """CSV reader options for event logs."""
    opts = dict(CSV_READ_OPTIONS)
    # Quoted line breaks need multiLine, which makes each file one split.
    opts["multiLine"] = "true" if multi_line else "false"
    return opts


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f)).alias(f)
            for f in LOG_FIELDS
        ]
    )


def read_event_log(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The nine text fields of every data line of the CSV log(s) at ``path``."""
    raw = spark.read.schema(LOG_TEXT_SCHEMA).options(**read_log_options(multi_line)).csv(path)
    return _restore_empty(raw)


def stream_event_log(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """A growing folder of CSV logs as a stream of the nine text fields."""
    reader = spark.readStream.schema(LOG_TEXT_SCHEMA).options(**read_log_options(multi_line))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _restore_empty(reader.csv(folder))


def freeze_split_planning(spark: SparkSession) -> None:
    """Make file split sizes independent of the cluster's current size.

    Spark sizes file splits from the number of cores when the input is small
    next to the cluster. Line numbering reads the files twice and needs the
    same splits both times, so unless the session already fixes
    ``spark.sql.files.minPartitionNum`` it is fixed at today's parallelism.
    """
    key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))


def scan_event_log(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV log files with a header and number their lines.

    Files are taken in path order; ``line_no`` counts data lines from 1 across
    all files, so a log split into consecutive files keeps its numbering. The
    files must not change while the result is in use. Should the two reads
    ever disagree on the splits, the affected lines keep their fields with a
    NULL ``line_no`` rather than being dropped.

    ``multi_line`` allows for line breaks in quoted fields. A quote must then be
    written as CSV writers do, doubled inside a quoted field; ``multi_line=False``
    takes lines as they are.
    """
    freeze_split_planning(spark)
    if multi_line:
        return _restore_empty_numbered(log_records(log_text(spark.read, path)))
    raw = spark.read.schema(LOG_TEXT_SCHEMA).options(**read_log_options(multi_line)).csv(path)
    raw = raw.select(
        *[
            F.when(F.col(f) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f)).alias(f)
            for f in LOG_FIELDS
        ],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # One row per file split: how many lines it holds and where its ids start.
    # The table has one row per input split, so one task can order it.
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_pos").alias("_first")
    )
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialize(
        splits.select(
            "_file",
            "_block",
            "_first",
            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    numbered = raw.join(splits, ["_file", "_block"], "left")
    return numbered.select(
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).alias("line_no"),
        *LOG_FIELDS,
    )


def log_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """The lines of CSV files as they are, and the file split that each is from."""
    return reader.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def log_records(lines: DataFrame) -> DataFrame:
    """``line_no`` and ``record``, the text of each CSV record but the files' headers, from their ``log_text``.

    In a split without line breaks in quotes every line is a record, and its place is its
    number. Only the texts of other splits are gathered by split.
    """
    split = ["_file", "_block"]
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    text = lines.select(
        "value",
        *split,
        F.monotonically_increasing_id().alias("_pos"),
        (quotes % 2).alias("_quotes"),
        (~F.col("value").isin("", "\r")).alias("_filled"),  # an empty line is no record
    )
    own = Window.partitionBy(*split).orderBy("_pos")
    earlier = (Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("_quotes").over(own.rowsBetween(*earlier)), F.lit(0)) % 2
    # One row per split, whichever way its first line is to be taken.
    splits = text.select(*split, "_pos", "_quotes", "_filled", odd.alias("_odd")).groupBy(*split).agg(
        (F.sum("_quotes") % 2).alias("_turns"),
        F.count_if(F.col("_filled") & (F.col("_odd") == 0)).alias("_if_outside"),
        F.count_if(F.col("_filled") & (F.col("_odd") == 1)).alias("_if_inside"),
        ((F.max("_quotes") == 0) & F.min("_filled")).alias("_even"),
        F.min("_pos").alias("_first"),
    )
    in_file = Window.partitionBy("_file").orderBy("_block")
    inside = F.coalesce(F.sum("_turns").over(in_file.rowsBetween(*earlier)), F.lit(0)) % 2
    splits = splits.withColumn("_inside", inside).withColumn("_records", F.expr("if(_inside = 0, _if_outside, _if_inside)"))
    before = F.coalesce(F.sum("_records").over(in_file.rowsBetween(*earlier)), F.lit(0))
    # Each file's first record is its header and has no number.
    header = F.when(F.row_number().over(in_file) == 1, 1).otherwise(0)
    all_before = F.sum(F.col("_records") - header).over(Window.orderBy(*split).rowsBetween(*earlier))
    plain = F.col("_even") & (F.col("_inside") == 0)
    splits = splits.select(
        *split, "_inside", "_first", plain.alias("_plain"), before.alias("_before"), F.coalesce(all_before, F.lit(0)).alias("_all_before")
    )
    placed = text.join(F.broadcast(materialize(splits)), split, "left")

    def numbers(started: Column) -> list[Column]:
        """A record's number in its file and in the log, if it is the split's ``started``-th."""
        # In a file's first split the header takes the first place.
        line_no = F.col("_all_before") + started - F.when(F.col("_before") == 0, 1).otherwise(0)
        return [(F.col("_before") + started).alias("_no"), line_no.alias("line_no")]

    alone = placed.where("_plain").select(*numbers(F.col("_pos") - F.col("_first") + 1), F.col("value").alias("record"))
    mixed = placed.where("not coalesce(_plain, false)").withColumn("_odd", odd)
    mixed = mixed.withColumn("_goes_on", (F.col("_odd") + F.col("_inside")) % 2 == 1)
    mixed = mixed.withColumn("_start", F.col("_filled") & ~F.col("_goes_on")).where("_start or _goes_on or _inside is null")
    started = F.count_if(F.col("_start")).over(own.rowsBetween(Window.unboundedPreceding, 0))
    numbered = mixed.select("value", *split, "_pos", *numbers(started), (F.col("_goes_on") | (F.col("_quotes") == 1)).alias("_part"))
    whole = numbered.where("not coalesce(_part, false)").select("_no", "line_no", F.col("value").alias("record"))
    # A record over several lines, which may lie in several splits.
    parts = numbered.where("_part").groupBy("_file", "_no").agg(
        F.min("line_no").alias("line_no"), F.array_sort(F.collect_list(F.struct("_block", "_pos", "value"))).alias("_lines")
    )
    joined = parts.select("_no", "line_no", F.array_join("_lines.value", "\n").alias("record"))
    records = alone.union(whole).union(joined).where("_no > 1 or _no is null")
    return records.select("line_no", F.regexp_replace("record", r"\r\z", "").alias("record"))


def parse_arriving_logs(spark: SparkSession, folder: str, out: str, checkpoint: str) -> None:
    """Take in the CSV logs that are new in ``folder``, and write their nine text fields under ``out``.

    Many tasks read one large file, line breaks in quotes or not. A batch that is
    complete is not written again after a restart.
    """

    def parse(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch_id={batch_id}"
        if not path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            _restore_empty_numbered(log_records(batch)).select(*LOG_FIELDS).write.mode("overwrite").parquet(target)

    writer = log_text(spark.readStream, folder).writeStream.foreachBatch(parse)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _restore_empty_numbered(records: DataFrame) -> DataFrame:
    """The nine fields of each record, parsed once."""
    schema = ", ".join(f"{name} string" for name in LOG_FIELDS)
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "inferSchema", "enforceSchema", "encoding")}
    fields = records.select("line_no", F.inline(F.array(F.from_csv("record", schema, options))))
    return fields.select("line_no", *[F.when(F.col(f) == _QUOTED_EMPTY, "").otherwise(F.col(f)).alias(f) for f in LOG_FIELDS])
