"""Readers for raw text files stored one line per row: ``(path, line_no, line)``.

The folder in ``path`` names the kind of file.  Files are parsed with Spark expressions:
a file's header (line 1) is joined to its data lines, CSV cells are split with a
quote-aware pattern, and numbers and dates are read with ``try_*`` casts so a bad cell
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV cell after its comma: a double-quoted field, in which "" stands for a quote, or plain text.
_CSV_CELL = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
# Cells that mean "no value" in the daily reports.
REPORT_NULL_TOKENS = ["Nr", "NR", "-", ""]
# Date layouts of the daily reports: ISO, US month/day/year and day month-name year.
REPORT_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "M/d/yyyy", "dd MMM yyyy", "d MMM yyyy"]


def files_under(landing: DataFrame, folder: str) -> DataFrame:
    return landing.filter(F.col("path").startswith(folder.rstrip("/") + "/"))


def file_stem(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]+?)(\.[^./]*)?$", 1)


def csv_cells(line: str | Column) -> Column:
    """Split a CSV line into cells, removing the quotes around quoted cells."""
    c = F.col(line) if isinstance(line, str) else line
    cells = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_CSV_CELL), 1)
    return F.transform(cells, lambda x: F.replace(F.regexp_replace(x, r'^"|"$', ""), F.lit('""'), F.lit('"')))


def report_number(cell: Column) -> Column:
    """Null for the missing-value tokens, else the number with thousands commas removed."""
    trimmed = F.trim(cell)
    return F.when(trimmed.isin(*REPORT_NULL_TOKENS) | cell.isNull(), F.lit(None).cast("double")) \
            .otherwise(F.regexp_replace(trimmed, ",", "").try_cast("double"))


def report_date(cell: Column) -> Column:
    d = F.trim(cell)
    return F.coalesce(*[F.try_to_date(d, fmt) for fmt in REPORT_DATE_FORMATS])


def report_lines(landing: DataFrame, folder: str = "reports") -> DataFrame:
    """Daily report lines with their file's header: one row per distinct data line.

    Columns: country, path, date, variable, national, regions (array of struct(region,
    value)).  Lines holding '%' are dropped; a line repeated within a file counts once.
    """
    files = files_under(landing, folder).withColumn(
        "country", F.regexp_extract("path", folder.rstrip("/") + r"/([^/]+)/", 1))
    headers = files.filter(F.col("line_no") == 1).select("path", csv_cells("line").alias("header"))
    data = (files.filter((F.col("line_no") > 1) & ~F.col("line").contains("%"))
                 .select("country", "path", "line").distinct())
    joined = data.join(headers, "path").withColumn("cells", csv_cells("line"))
    region_cells = F.slice(F.arrays_zip(F.col("header").alias("region"), F.col("cells").alias("raw")), 4,
                           F.greatest(F.size("header") - 3, F.lit(0)))
    return joined.select(
        "country", "path",
        report_date(F.get(F.col("cells"), 0)).alias("date"),
        F.trim(F.get(F.col("cells"), 1)).alias("variable"),
        report_number(F.get(F.col("cells"), 2)).alias("national"),
        F.transform(region_cells, lambda z: F.struct(z["region"].alias("region"),
                                                      report_number(z["raw"]).alias("value"))).alias("regions"))


def report_values(lines: DataFrame) -> DataFrame:
    """Long form of report lines: one row per (line, region), national included as 'National'."""
    national = F.array(F.struct(F.lit("National").alias("region"), F.col("national").alias("value")))
    return (lines.select("country", "path", "date", "variable",
                         F.explode(F.concat(national, F.col("regions"))).alias("r"))
                 .select("country", "path", "date", "variable", "r.region", "r.value"))


PASSENGER_SCHEMA = T.StructType([
    T.StructField("pclass", T.IntegerType()), T.StructField("survived", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()), T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()), T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()), T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()), T.StructField("boat", T.StringType()),
    T.StructField("body", T.DoubleType()), T.StructField("home_dest", T.StringType()),
])


def passengers(landing: DataFrame, folder: str = "manifests") -> DataFrame:
    """Passenger manifests parsed as CSV (header line skipped, quoted fields, empty = null)."""
    lines = files_under(landing, folder).filter(F.col("line_no") > 1)
    parsed = lines.select(F.from_csv("line", PASSENGER_SCHEMA.simpleString(),
                                     {"mode": "PERMISSIVE", "nullValue": ""}).alias("p"))
    return parsed.select("p.*")


def sample_counts(landing: DataFrame, folder: str = "samples") -> DataFrame:
    """Headerless per-barcode count files: (barcode, taxon, count)."""
    files = files_under(landing, folder).filter(~file_stem("path").startswith("metadata_"))
    cells = csv_cells("line")
    return files.select(file_stem("path").alias("barcode"), F.get(cells, 0).alias("taxon"),
                        F.trim(F.get(cells, 1)).try_cast("bigint").alias("count"))


def sample_metadata(landing: DataFrame, folder: str = "samples") -> DataFrame:
    """Metadata sheets BARCODE,GROUP,SAMPLE; empty group or sample becomes 'unknown'."""
    files = files_under(landing, folder).filter(file_stem("path").startswith("metadata_")) \
        .filter(F.col("line_no") > 1)
    cells = csv_cells("line")
    unknown = lambda c: F.when(F.trim(c).isNull() | (F.trim(c) == ""), F.lit("unknown")).otherwise(F.trim(c))
    return files.select(F.trim(F.get(cells, 0)).alias("barcode"), unknown(F.get(cells, 1)).alias("group"),
                        unknown(F.get(cells, 2)).alias("sample"))


def flagged_tsv(landing: DataFrame, path_suffix: str) -> DataFrame:
    """Yearly table with a comma-packed key, one column per year, ':' for missing, letter flags.

    Returns (age, unit, sex, geo, year, value, flag), missing cells kept as null rows.
    """
    files = landing.filter(F.col("path").endswith(path_suffix))
    header = files.filter(F.col("line_no") == 1).select(
        "path", F.transform(F.split("line", "\t"), lambda c: F.trim(c)).alias("header"))
    data = files.filter(F.col("line_no") > 1).select("path", F.split("line", "\t").alias("cells"))
    joined = data.join(header, "path")
    key = F.split(F.get(F.col("cells"), 0), ",")
    cells = F.slice(F.arrays_zip(F.col("header").alias("year"), F.col("cells").alias("raw")), 2,
                    F.greatest(F.size("cells") - 1, F.lit(0)))
    long = joined.select(
        F.get(key, 0).alias("age"), F.get(key, 1).alias("unit"), F.get(key, 2).alias("sex"),
        F.get(key, 3).alias("geo"), F.explode(cells).alias("z"))
    raw = F.trim(F.col("z.raw"))
    number = F.regexp_extract(raw, r"^(-?[0-9]+(?:\.[0-9]+)?)(?:\s+([A-Za-z]+))?$", 1)
    flag = F.regexp_extract(raw, r"^(-?[0-9]+(?:\.[0-9]+)?)(?:\s+([A-Za-z]+))?$", 2)
    return long.select(
        "age", "unit", "sex", "geo", F.col("z.year").try_cast("int").alias("year"),
        F.when(number != "", number.try_cast("double")).alias("value"),
        F.when((number != "") & (flag != ""), flag).alias("flag"))
