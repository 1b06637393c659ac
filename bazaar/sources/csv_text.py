"""Read quoted CSV in parallel, also where fields hold line breaks.

A line break ends a record only if the quotes before it are even in number.  So the quotes of
every byte range of a file are counted first; added up from the start of the file, they tell
whether a range begins inside a quoted field.  Each range can then be cut into records on its
own.  A record that crosses the border of a range comes in pieces, which are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How fields are written: quotes within a field are doubled, and blanks belong to it.  The null
#: value is a text that no field has, or an empty text in quotes would be NULL too.
OPTIONS = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1", "nullValue": "\0"}

#: A whole record, and the pieces of one that crosses the border of a range.
WHOLE, FIRST, MIDDLE, LAST = range(4)


def _record_cutter(columns: tuple[str, ...]):
    """A function over the lines of ranges, in order, that gives records and pieces of records."""
    whole, first, middle, last = WHOLE, FIRST, MIDDLE, LAST

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        at, inside, begun, lines, header, rows = None, False, False, [], False, []

        def close(done: bool) -> None:
            nonlocal lines, begun, header
            if lines and not header:
                rows.append((*at, (last if done else middle) if begun else (whole if done else first), "\n".join(lines)))
            lines, begun, header = [], False, False

        for batch in batches:
            for path, start, starts_inside, line in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, start) != at:
                    close(False)
                    at, inside, begun, header = (path, start), starts_inside, starts_inside, start == 0
                lines.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    close(True)
            yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in rows], _arrow_schema(pa))
            rows.clear()
        close(False)
        yield pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in rows], _arrow_schema(pa))

    def _arrow_schema(pa):
        return pa.schema(list(zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.string()))))

    return cut


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but the headers, in one column ``record``."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    ranges = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    # one row for each byte range of a file, far fewer than lines
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("file", "start", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside")).collect()
    ranges = spark.createDataFrame(ranges, "file string, start long, inside boolean")
    placed = lines.join(F.broadcast(ranges), ["file", "start"]).select("file", "start", "inside", "value")
    cut = placed.mapInArrow(_record_cutter(("file", "start", "piece", "record")), "file string, start long, piece int, record string")
    records = cut.where(F.col("piece") == WHOLE).select("record")
    if ranges.where("inside").isEmpty():
        return records
    order = Window.partitionBy("file").orderBy("start", F.col("piece") == FIRST)
    pieces = cut.where(F.col("piece") != WHOLE).withColumn("number", F.count(F.when(F.col("piece") == FIRST, 1)).over(order))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("start", "record"))), lambda p: p["record"]), "\n")
    return records.union(pieces.groupBy("file", "number").agg(joined.alias("record")).select("record"))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed CSV file, or a folder of them, as text.

    An empty field is NULL and ``""`` an empty text.  Every file has the same header.  Lines
    end in a line feed, before which a carriage return is dropped outside quotes.
    """
    names = spark.read.options(header=True, **OPTIONS | {"multiLine": "false"}).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    record = F.regexp_replace("record", "\r$", "")
    return _records(spark, path).where(F.trim(record) != "").select(F.from_csv(record, schema, OPTIONS).alias("r")).select("r.*")
