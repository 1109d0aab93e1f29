"""CSV deliveries: every column read as text, exactly as delivered.

Quoting follows RFC 4180: a field holding a comma, quote or line break is quoted
and inner quotes are doubled.  Nothing is trimmed or inferred, and an empty field
is null.  Files read together must have equal headers; others are refused.

Any table may hold a quoted line break.  A part of such a file can't tell whether it starts inside
quotes, so the quotes of all parts are counted first, and records that span lines are put together
from them.  So large files are shared out over several tasks, whatever they hold.  Only files with
quotes inside unquoted fields are read by one task each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.specs import TableSpec

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: A quote that neither opens nor closes a field and isn't doubled.
_STRAY_QUOTE = r'[^",]"[^",\r]'
#: Parts are cut into blocks of 2^16 lines, so that no task gets much more than others when they are shuffled.
_BLOCK_BITS = 16
_BLOCK = ("path", "start", "block")
_LINKED_BLOCK = (
    "path string, start bigint, block bigint, first_line bigint, n_odd bigint, headed boolean, returns boolean, "
    "inside int, ends_inside int, cut bigint, end bigint"
)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines with their file, the place where their part of it starts, their block, and a number that grows inside a part."""
    n_quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        (n_quotes % 2).alias("odd"),
    )
    return lines.withColumn("block", F.shiftright("line", _BLOCK_BITS))


def _in_order(blocks: list[Row]) -> list[Row]:
    return sorted(blocks, key=lambda block: (block["path"], block["start"], block["block"]))


def _linked_blocks(blocks: list[Row]) -> list[tuple]:
    """Adds to each block whether it starts and ends inside quotes, and names for the records cut at its two ends.

    A record that goes on in later blocks is named after the first line of the block it starts in.
    """
    linked, path, returns, inside, cut = [], None, False, 0, None
    for block in _in_order(blocks):
        headed = block["path"] != path
        if headed:
            path, returns, inside, cut = block["path"], block["header"].endswith("\r"), 0, None
        ends_inside = (inside + block["n_odd"]) % 2
        end = cut if inside and not block["n_odd"] else block["first_line"]  # the former: all of it is one record's middle
        linked.append((*(block[c] for c in (*_BLOCK, "first_line", "n_odd")), headed, returns, inside, ends_inside, cut, end))
        inside, cut = ends_inside, end
    return linked


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every record but the headers, as one text each."""
    so_far = Window.partitionBy(*_BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    known = lines.withColumn("seen", F.sum("odd").over(so_far)).join(F.broadcast(blocks), [*_BLOCK])
    known = known.where(~F.col("headed") | (F.col("line") > F.col("first_line")))
    value = F.when(F.col("returns"), F.regexp_replace("value", "\r$", "")).otherwise(F.col("value"))
    before = F.col("inside") + F.col("seen") - F.col("odd")  # odd: the line starts inside quotes
    alone = (before % 2 == 0) & (F.col("odd") == 0)
    cut = F.when((F.col("inside") == 1) & (F.col("seen") == F.col("odd")), F.col("cut")).when(
        (F.col("ends_inside") == 1) & (F.col("seen") == F.col("n_odd")), F.col("end")
    )
    pieces = known.where(~alone).select(
        "path",
        F.coalesce(cut, "first_line").alias("block"),
        F.when(cut.isNull(), F.floor(before / 2)).alias("number"),  # of a record that lies inside its block
        F.struct("start", "line", value.alias("value")).alias("piece"),
    )
    joined = F.array_join(F.sort_array(F.collect_list("piece"))["value"], "\n")
    spanning = pieces.groupBy("path", "block", "number").agg(joined.alias("record")).select("record")
    return known.where(alone).select(value.alias("record")).where("record != ''").union(spanning)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with the header's column names, every column as text."""
    by_file = spark.read.options(**READ_OPTIONS, multiLine=True)
    lines = _numbered_lines(spark, path)
    if lines.rdd.getNumPartitions() <= 1:  # known from the files' sizes; no job runs
        return by_file.csv(path)
    blocks = lines.groupBy(*_BLOCK).agg(
        F.min("line").alias("first_line"),
        F.sum("odd").alias("n_odd"),
        F.min_by(F.when(F.col("start") == 0, F.col("value")), "line").alias("header"),
        F.bool_or(F.col("value").rlike(_STRAY_QUOTE)).alias("stray"),
    ).collect()  # one row per block
    if not any(block["n_odd"] for block in blocks):  # no record spans lines
        return spark.read.options(**READ_OPTIONS).csv(path)
    if all(block["start"] == 0 for block in blocks):  # each file is one part already
        return by_file.csv(path)
    headers = {block["header"].rstrip("\r") for block in {block["path"]: block for block in reversed(_in_order(blocks))}.values()}
    if any(block["stray"] for block in blocks) or len(headers) > 1 or any(not header or header.count('"') % 2 for header in headers):
        return by_file.csv(path)
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in by_file.csv(path).columns)
    records = _records(lines, spark.createDataFrame(_linked_blocks(blocks), _LINKED_BLOCK))
    options = {name: value for name, value in READ_OPTIONS.items() if name not in ("header", "inferSchema", "enforceSchema")}
    return records.select(F.from_csv("record", schema, options).alias("row")).select("row.*")


def read_delivery(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """One table's delivery, columns matched by header name, in the table's order."""
    return read_csv_text(spark, path).select(*spec.source_columns)
