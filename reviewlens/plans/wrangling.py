"""Jobs over the raw text files of the side analyses (``landing_files``).

Daily outbreak reports become monthly daily averages and per-line reconciliations;
per-barcode count files are stacked and joined to their metadata; passenger manifests
give survival rates; the yearly unemployment table is unpacked into a long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.scalar import first_char, last_word
from reviewlens.operators import stats as ST
from reviewlens.operators import wrangle as W
from reviewlens.sources import landing as L
from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import read_table

# Report variables that make up each measure, in the three layouts' wordings.
MEASURE_VARIABLES = {
    "new_cases": ["susp_new", "prob_new", "conf_new",
                  "Cases - suspected (new)", "Cases - probable (new)", "Cases - confirmed (new)",
                  "Fresh suspect cases", "Fresh probable cases", "Fresh confirmed cases"],
    "deaths": ["deaths_new", "Deaths reported (new)", "Fresh deaths"],
}
REPORT_MONTHS = list(range(3, 12))
YEARS = (1990, 2016)


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def measure_of(variable: str) -> F.Column:
    expr = None
    for measure, names in MEASURE_VARIABLES.items():
        cond = F.col(variable).isin(*names)
        expr = F.when(cond, F.lit(measure)) if expr is None else expr.when(cond, F.lit(measure))
    return expr


def monthly_averages(lines: DataFrame) -> DataFrame:
    """Per (country, month, measure, region): summed values over distinct reporting dates."""
    tagged = lines.withColumn("measure", measure_of("variable")).filter(F.col("measure").isNotNull()) \
                  .withColumn("month", F.month("date"))
    days = tagged.groupBy("country", "month", "measure").agg(F.count_distinct("date").alias("days"))
    values = L.report_values(tagged.drop("measure", "month")).join(
        tagged.select("path", "date", "variable", "measure", "month").distinct(), ["path", "date", "variable"])
    sums = values.groupBy("country", "month", "measure", "region").agg(
        F.sum("value").alias("total"), F.count("value").alias("n"))
    return (sums.filter(F.col("n") > 0).join(days, ["country", "month", "measure"])
                .select("country", F.col("month").cast("int"), "measure", "region",
                        (F.col("total") / F.col("days")).alias("daily_average")))


def outbreak_monthly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_averages(L.report_lines(_landing(spark, data_dir)))


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = L.report_lines(_landing(spark, data_dir))
    vals = F.filter(F.transform("regions", lambda r: r["value"]), lambda v: v.isNotNull())
    regions_sum = F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, v: a + v))
    return lines.select("country", "date", "variable", regions_sum.alias("regions_sum"),
                        F.col("national"), (F.col("national") - regions_sum).alias("difference"))


def transpose_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    avg = outbreak_monthly_averages(spark, data_dir)
    wide = avg.groupBy("country", "measure", "region").pivot("month", REPORT_MONTHS).agg(F.first("daily_average"))
    return wide.select("country", "measure", "region",
                       *[F.col(str(m)).alias(f"m{m:02d}") for m in REPORT_MONTHS])


def sample_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files keyed by barcode joined to the metadata; key repeats written beside it."""
    landing = _landing(spark, data_dir)
    table = L.sample_counts(landing).join(L.sample_metadata(landing), "barcode") \
        .select("barcode", "taxon", "count", "group", "sample")
    repeats = W.key_repeats(table, ["barcode", "taxon"])
    StageStore.new_run(spark, "sample_counts_table").parquet("key_repeats", repeats)
    return table


def _rates(df: DataFrame, by: list[str]) -> list:
    return [F.count(F.lit(1)).alias("passengers"),
            F.count_if(F.col("survived") == 1).cast("bigint").alias("survivors")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", F.col("survivors") / F.col("passengers"))


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = L.passengers(_landing(spark, data_dir))
    g = p.groupingSets([["pclass", "sex"], ["pclass"]], "pclass", "sex").agg(
        *_rates(p, []), F.grouping("sex").alias("_gs"))
    g = g.filter((F.col("_gs") == 1) | F.col("sex").isNotNull()).drop("_gs")
    return _with_rate(g)


def passenger_age_split_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = L.passengers(_landing(spark, data_dir)).filter(F.col("age").isNotNull())
    median = ST.exact_quantiles(p, [], "age", {"m": 0.5}).first()["m"]
    grouped = p.withColumn("age_group", F.when(F.col("age") <= F.lit(median), "younger").otherwise("older"))
    return _with_rate(grouped.groupBy("age_group", "pclass", "sex").agg(*_rates(grouped, [])))


def deck_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = L.passengers(_landing(spark, data_dir)).select(
        "survived", first_char("cabin").alias("deck"), last_word("boat").alias("boat_last"))
    g = p.groupingSets([["deck"], ["boat_last"]], "deck", "boat_last").agg(
        *_rates(p, []), F.grouping("deck").alias("_gd"))
    return _with_rate(g.select(
        F.when(F.col("_gd") == 0, "deck").otherwise("boat").alias("kind"),
        F.when(F.col("_gd") == 0, F.col("deck")).otherwise(F.col("boat_last")).alias("value"),
        "passengers", "survivors"))


def unemployment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.flagged_tsv(_landing(spark, data_dir), "tables/unemployment_rates.tsv")


def unemployment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unemployment_long(spark, data_dir)
    sex = long.filter((F.col("age") == "TOTAL") & F.col("sex").isin("M", "F")) \
              .select("unit", "geo", F.lit("sex").alias("breakdown"), F.col("sex").alias("band"), "year", "value")
    age = long.filter((F.col("sex") == "T") & (F.col("age") != "TOTAL")) \
              .select("unit", "geo", F.lit("age").alias("breakdown"), F.col("age").alias("band"), "year", "value")
    series = sex.unionByName(age)
    values = series.groupBy("unit", "geo", "breakdown", "band", "year").agg(F.avg("value").alias("value"))
    grid = series.select("unit", "geo", "breakdown", "band").distinct() \
        .withColumn("year", F.explode(F.sequence(F.lit(YEARS[0]), F.lit(YEARS[1]))))
    return grid.join(values, ["unit", "geo", "breakdown", "band", "year"], "left") \
        .select("unit", "geo", "breakdown", "band", F.col("year").cast("int"), "value")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_REPORT_LINES_SQL = r"""
WITH files AS (
  SELECT path, line_no, line, regexp_extract(path, 'reports/([^/]+)/', 1) AS country
  FROM landing_files WHERE starts_with(path, 'reports/')),
headers AS (
  SELECT path, list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                              lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS header
  FROM files WHERE line_no = 1),
data AS (
  SELECT DISTINCT country, path, line FROM files WHERE line_no > 1 AND NOT contains(line, '%')),
cells AS (
  SELECT d.country, d.path, h.header,
         list_transform(regexp_extract_all(d.line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                        lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS cells
  FROM data d JOIN headers h USING (path)),
lines AS (
  SELECT country, path, header, cells,
         CAST(coalesce(try_strptime(trim(cells[1]), '%Y-%m-%d'), try_strptime(trim(cells[1]), '%m/%d/%Y'),
                       try_strptime(trim(cells[1]), '%d %b %Y')) AS DATE) AS date,
         trim(cells[2]) AS variable,
         list_transform(cells, lambda x: CASE WHEN x IS NULL OR trim(x) IN ('Nr', 'NR', '-', '') THEN NULL
                                         ELSE TRY_CAST(replace(trim(x), ',', '') AS DOUBLE) END) AS nums
  FROM cells)
"""

# Per report line: the national total beside the sum of the regional cells.
RECONCILE_REPORT_TOTALS_SQL = _REPORT_LINES_SQL + r"""
SELECT country, date, variable, regions_sum, national, national - regions_sum AS difference
FROM (SELECT country, date, variable, nums[3] AS national,
             list_sum(list_filter(nums[4:len(header)], lambda x: x IS NOT NULL)) AS regions_sum FROM lines)
"""

# Monthly daily averages of new cases and deaths per country and region.
OUTBREAK_MONTHLY_AVERAGES_SQL = _REPORT_LINES_SQL + r"""
, tagged AS (
  SELECT *, month(date) AS month,
         CASE WHEN variable IN ('susp_new', 'prob_new', 'conf_new', 'Cases - suspected (new)',
                                'Cases - probable (new)', 'Cases - confirmed (new)', 'Fresh suspect cases',
                                'Fresh probable cases', 'Fresh confirmed cases') THEN 'new_cases'
              WHEN variable IN ('deaths_new', 'Deaths reported (new)', 'Fresh deaths') THEN 'deaths' END AS measure
  FROM lines),
days AS (SELECT country, month, measure, count(DISTINCT date) AS days FROM tagged
         WHERE measure IS NOT NULL GROUP BY ALL),
vals AS (
  SELECT country, month, measure, CASE WHEN i = 3 THEN 'National' ELSE header[i] END AS region, nums[i] AS value
  FROM (SELECT *, unnest(generate_series(3, len(header))) AS i FROM tagged WHERE measure IS NOT NULL))
SELECT v.country, CAST(v.month AS INTEGER) AS month, v.measure, v.region, sum(v.value) / any_value(d.days) AS daily_average
FROM vals v JOIN days d USING (country, month, measure)
GROUP BY v.country, v.month, v.measure, v.region HAVING count(v.value) > 0
"""

_PASSENGERS_SQL = r"""
WITH raw AS (
  SELECT list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                        lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS c
  FROM landing_files WHERE starts_with(path, 'manifests/') AND line_no > 1),
passengers AS (
  SELECT TRY_CAST(c[1] AS INTEGER) AS pclass, TRY_CAST(c[2] AS INTEGER) AS survived, nullif(c[4], '') AS sex,
         TRY_CAST(nullif(c[5], '') AS DOUBLE) AS age, nullif(c[10], '') AS cabin, nullif(c[12], '') AS boat
  FROM raw)
"""

# Survival by class and sex, plus one row per class with sex null.
PASSENGER_SURVIVAL_RATES_SQL = _PASSENGERS_SQL + """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM passengers WHERE sex IS NOT NULL GROUP BY pclass, sex
UNION ALL
SELECT pclass, NULL, count(*), count(*) FILTER (WHERE survived = 1), count(*) FILTER (WHERE survived = 1) / count(*)
FROM passengers GROUP BY pclass
"""

# Survival by age group (split at the median age), class and sex.
PASSENGER_AGE_SPLIT_RATES_SQL = _PASSENGERS_SQL + """
, aged AS (SELECT * FROM passengers WHERE age IS NOT NULL),
med AS (SELECT median(age) AS m FROM aged)
SELECT CASE WHEN age <= m THEN 'younger' ELSE 'older' END AS age_group, pclass, sex,
       count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM aged, med GROUP BY ALL
"""

# Survival by cabin deck and by the last boat reported.
DECK_SURVIVAL_RATES_SQL = _PASSENGERS_SQL + """
SELECT 'deck' AS kind, substr(cabin, 1, 1) AS value, count(*) AS passengers,
       count(*) FILTER (WHERE survived = 1) AS survivors, count(*) FILTER (WHERE survived = 1) / count(*) AS rate
FROM passengers GROUP BY 2
UNION ALL
SELECT 'boat', CASE WHEN boat IS NULL THEN NULL ELSE list_last(string_split(trim(boat), ' ')) END, count(*),
       count(*) FILTER (WHERE survived = 1), count(*) FILTER (WHERE survived = 1) / count(*)
FROM passengers GROUP BY 2
"""

# Count files stacked with their barcode and joined to the metadata sheets.
SAMPLE_COUNTS_TABLE_SQL = r"""
WITH counts AS (
  SELECT regexp_extract(path, '([^/]+?)(\.[^./]*)?$', 1) AS barcode,
         list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1), lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS c
  FROM landing_files WHERE starts_with(path, 'samples/')
   AND NOT starts_with(regexp_extract(path, '([^/]+?)(\.[^./]*)?$', 1), 'metadata_')),
meta AS (
  SELECT list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1), lambda x: regexp_replace(x, '^"|"$', '', 'g')) AS c
  FROM landing_files WHERE starts_with(path, 'samples/')
   AND starts_with(regexp_extract(path, '([^/]+?)(\.[^./]*)?$', 1), 'metadata_') AND line_no > 1)
SELECT k.barcode, k.c[1] AS taxon, TRY_CAST(trim(k.c[2]) AS BIGINT) AS count,
       coalesce(nullif(trim(m.c[2]), ''), 'unknown') AS "group", coalesce(nullif(trim(m.c[3]), ''), 'unknown') AS sample
FROM counts k JOIN meta m ON k.barcode = trim(m.c[1])
"""

_UNEMPLOYMENT_LONG_CTE = r"""
WITH f AS (SELECT * FROM landing_files WHERE ends_with(path, 'tables/unemployment_rates.tsv')),
h AS (SELECT path, list_transform(string_split(line, chr(9)), lambda x: trim(x)) AS header FROM f WHERE line_no = 1),
d AS (SELECT path, string_split(line, chr(9)) AS cells FROM f WHERE line_no > 1),
cells AS (SELECT string_split(cells[1], ',') AS k, header, cells, unnest(generate_series(2, len(cells))) AS i
          FROM d JOIN h USING (path)),
long AS (
  SELECT k[1] AS age, k[2] AS unit, k[3] AS sex, k[4] AS geo, TRY_CAST(header[i] AS INTEGER) AS year,
         regexp_extract(trim(cells[i]), '^(-?[0-9]+(\.[0-9]+)?)(\s+([A-Za-z]+))?$', 1) AS num,
         regexp_extract(trim(cells[i]), '^(-?[0-9]+(\.[0-9]+)?)(\s+([A-Za-z]+))?$', 4) AS flag
  FROM cells)
"""

# The yearly table as one row per (series, year), missing cells as nulls.
UNEMPLOYMENT_LONG_SQL = _UNEMPLOYMENT_LONG_CTE + """
SELECT age, unit, sex, geo, year, CASE WHEN num <> '' THEN TRY_CAST(num AS DOUBLE) END AS value,
       CASE WHEN num <> '' AND flag <> '' THEN flag END AS flag
FROM long
"""

# Sex and age-band breakdowns per country on the full 1990-2016 year grid.
UNEMPLOYMENT_BREAKDOWN_SQL = _UNEMPLOYMENT_LONG_CTE + """
, v AS (SELECT age, unit, sex, geo, year, CASE WHEN num <> '' THEN TRY_CAST(num AS DOUBLE) END AS value FROM long),
series AS (
  SELECT unit, geo, 'sex' AS breakdown, sex AS band, year, value FROM v WHERE age = 'TOTAL' AND sex IN ('M', 'F')
  UNION ALL
  SELECT unit, geo, 'age', age, year, value FROM v WHERE sex = 'T' AND age <> 'TOTAL'),
grid AS (SELECT DISTINCT unit, geo, breakdown, band FROM series),
vals AS (SELECT unit, geo, breakdown, band, year, avg(value) AS value FROM series GROUP BY ALL)
SELECT g.unit, g.geo, g.breakdown, g.band, CAST(y.year AS INTEGER) AS year, vals.value
FROM grid g CROSS JOIN (SELECT unnest(generate_series(1990, 2016)) AS year) y
LEFT JOIN vals ON vals.unit = g.unit AND vals.geo = g.geo AND vals.breakdown = g.breakdown
 AND vals.band = g.band AND vals.year = y.year
"""
