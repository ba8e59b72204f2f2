"""CSV files read by many tasks, also where quoted cells hold line breaks.

Spark's own reader gives such a file to a single task, since a line break may lie
within a cell. Here every range of a file is read as lines. Whether a range begins
within quotes follows from the number of quotes before it: an odd one means so.
The quotes are counted per range and added up over the ranges, of which a file has one
for each ``spark.sql.files.maxPartitionBytes``. The task that reads a range then joins its
lines to records, and only the two records at a range's ends, which may need lines of
another, are shuffled.

The same pass finds damage: quotes left open at a file's end, and records with more
cells than the header.

A delivery is a file, or a folder of part files as Spark writes them, each with its
header. Empty lines between records are skipped; a byte-order mark isn't part of the header.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatepulse.schema import SOURCES

#: One cell after its comma: quoted, with inner quotes doubled, or plain.
CELL = r',("(?:[^"]|"")*"|[^,"]*)'


def _quotes(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))


def _is_odd(number: Column) -> Column:
    return number % 2 == 1


def _records_of_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lines of each range, which follow one another, to its numbered records.

    Lines that are records by themselves pass as they are; only lines within quotes are held.
    """
    place, number, is_open, held = None, 0, False, []

    def batch_of(numbers, texts, is_odd):
        files, starts = pa.repeat(place[0], len(texts)), pa.repeat(pa.scalar(place[1], pa.int64()), len(texts))
        columns = [files, starts, pa.array(numbers, pa.int64()), pa.array(texts, pa.string()), pa.array(is_odd, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["file", "range", "number", "text", "is_odd"])

    def rest():
        """The record that the range leaves open: its quotes are odd unless it was open from the start."""
        return batch_of([number], ["\n".join(held)], [number > 0])

    for batch in batches:
        files, starts = batch.column("file").dictionary_encode(), batch.column("range").to_numpy()
        codes = files.indices.to_numpy()
        cuts = np.flatnonzero((codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])) + 1
        for first, end in pairwise([0, *cuts.tolist(), batch.num_rows] if batch.num_rows else []):
            here = (files[first].as_py(), int(starts[first]))
            if here != place:
                if held:
                    yield rest()
                place, number, is_open, held = here, 0, batch.column("begins_open")[first].as_py(), []
            lines = batch.column("line").slice(first, end - first)
            is_odd = batch.column("is_odd").slice(first, end - first).to_numpy(zero_copy_only=False).astype(bool)
            after = (np.cumsum(is_odd) + is_open) % 2 == 1
            before = after ^ is_odd
            numbers = number + np.cumsum(~before)
            alone = ~before & ~after
            yield batch_of(numbers[alone], lines.filter(pa.array(alone)), np.zeros(alone.sum(), bool))
            ended = []
            for at in np.flatnonzero(~alone).tolist():
                held.append(lines[at].as_py())
                if not after[at]:
                    ended.append((int(numbers[at]), "\n".join(held)))
                    held = []
            if ended:
                yield batch_of([n for n, _ in ended], [text for _, text in ended], [n == 0 for n, _ in ended])
            number, is_open = int(numbers[-1]), bool(after[-1])
    if held:
        yield rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files below ``path``: file, record, is_header and is_closed (no quote left open)."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("range"),
        F.col("value").alias("line"),
        _quotes(F.col("value")).alias("quotes"),
    )
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "range").agg(F.sum("quotes").alias("quotes")).select(
        "file", "range", _is_odd(F.coalesce(F.sum("quotes").over(earlier), F.lit(0))).alias("begins_open")
    )
    placed = lines.withColumn("is_odd", _is_odd(F.col("quotes"))).drop("quotes").join(F.broadcast(ranges), ["file", "range"])
    parts = placed.select("file", "range", "line", "is_odd", "begins_open").mapInArrow(
        _records_of_ranges, "file string, range long, number long, text string, is_odd boolean"
    )
    # Number 0 continues a record of an earlier range; other parts with an odd number of quotes go on in a later one.
    is_piece = (F.col("number") == 0) | F.col("is_odd")
    whole = parts.filter(~is_piece).select("file", "range", "number", "text", F.lit(True).alias("is_closed"))
    in_file = Window.partitionBy("file").orderBy("range", "number")
    pieces = parts.filter(is_piece).withColumn("chain", F.sum((F.col("number") > 0).cast("int")).over(in_file))
    piece = F.struct("range", "number", "text")
    joined = pieces.groupBy("file", "chain").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"), (~_is_odd(F.count_if("is_odd"))).alias("is_closed")
    ).select(
        "file", F.col("pieces")[0]["range"].alias("range"), F.col("pieces")[0]["number"].alias("number"),
        F.array_join("pieces.text", "\n").alias("text"), "is_closed",
    )
    is_header = (F.col("range") == 0) & (F.col("number") == 1)
    text = F.regexp_replace("text", "\r$", "")
    return whole.unionByName(joined).select(
        "file",
        F.when(is_header, F.regexp_replace(text, "^\ufeff", "")).otherwise(text).alias("record"),
        is_header.alias("is_header"),
        "is_closed",
    ).filter("is_header OR record != ''")


def cells_of(record: Column) -> Column:
    """The cells of a record as an array, without their outer quotes."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    plain = lambda cell: F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda cell: F.when(cell.startswith('"'), plain(cell)).otherwise(cell))


def n_cells(record: Column) -> Column:
    """The number of cells of a record whose quotes are closed."""
    outside = F.regexp_replace(record, '"[^"]*"', "")
    return F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a CSV delivery as text, its files read in ranges; the first header names the columns."""
    records = csv_records(spark, path)
    first = records.filter("is_header").orderBy("file").select(cells_of(F.col("record")).alias("names")).first()
    names = first.names if first else []
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    row = F.from_csv("record", schema, {"escape": '"', "mode": "PERMISSIVE"}) if names else F.struct()
    return records.filter("NOT is_header").select(row.alias("row")).select(*[F.col("row")[name].alias(name) for name in names])


def _one_slash(file: str) -> Column:
    """A path with a single slash after its scheme; Spark writes local paths with one or three."""
    return F.regexp_replace(file, "^([^/:]+):/+", "$1:/").alias(file)


def check_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV delivery of a folder: file_name, table_name, status, missing_columns and row_count.

    The status is 'unreadable' for an open quote or surplus cells, else 'missing_columns',
    'empty' or 'ok'. Cells missing at a record's end are empty text. Names begin with
    their table's; other files in the folder are left out.
    """
    # Scans leave out files without a single byte, but Spark's listing has them.
    names = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    listed = spark.createDataFrame([(name,) for name in names], "file string").select(_one_slash("file"))
    name = F.regexp_extract("file", r"([^/=]+)(?:/part-[^/]*)?$", 1)
    header, is_row = F.col("record"), ~F.col("is_header")
    found = csv_records(spark, folder).groupBy("file").agg(
        F.max(F.when(F.col("is_header"), header)).alias("header"),
        F.max(F.when(is_row, n_cells(header))).alias("most_cells"),
        F.count_if(is_row).alias("n_rows"),
        F.bool_and("is_closed").alias("is_closed"),
    ).withColumn("file", _one_slash("file"))
    tables = {s.name: s.columns for s in SOURCES}
    required = F.create_map(*[part for name, columns in tables.items() for part in (F.lit(name), F.array(*map(F.lit, columns)))])
    per_file = listed.join(found, "file", "left").select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        cells_of(F.coalesce("header", F.lit(""))).alias("names"),
        F.coalesce(~F.col("is_closed") | (F.col("most_cells") > n_cells(F.col("header"))), F.lit(False)).alias("is_damaged"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.col("header").isNull().alias("is_blank"),
    ).withColumn("table_name", F.regexp_extract("file_name", f"^({'|'.join(tables)})", 1)).filter("table_name != ''")
    missing = F.when(~F.col("is_blank"), F.array_except(required[F.col("table_name")], F.col("names")))
    deliveries = per_file.groupBy("file_name", "table_name").agg(
        F.bool_or("is_damaged").alias("is_damaged"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(missing)))).alias("missing"),
        F.sum("n_rows").alias("n_rows"),
    )
    status = (
        F.when(F.col("is_damaged"), "unreadable").when(F.size("missing") > 0, "missing_columns").when(F.col("n_rows") == 0, "empty").otherwise("ok")
    )
    return deliveries.withColumn("status", status).select(
        "file_name",
        "table_name",
        "status",
        F.when(F.col("status") == "missing_columns", F.col("missing")).otherwise(F.array().cast("array<string>")).alias("missing_columns"),
        F.when(F.col("status") == "ok", F.col("n_rows")).alias("row_count"),
    )
