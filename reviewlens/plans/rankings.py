"""University rankings: read two saved rankings, match schools by name, fuse the ranks.

Ranking A's entries carry a detail-page URL; the staff and student counts are read from the
stored detail pages.  Ranking B carries its counts in the entries.  Schools are matched on
a normalised name and their two positions are fused into one rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.scalar import normalize_name, parse_number, parse_percent, safe_ratio
from reviewlens.operators import ranking as RK
from reviewlens.operators import stats as ST
from reviewlens.operators import wrangle as W
from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import read_table

A_FIELDS = ["title", "rank_display", "country", "region", "url"]
B_FIELDS = ["name", "aliases", "rank", "location", "stats_number_students",
            "stats_student_staff_ratio", "stats_pc_intl_students"]
# Detail-page blocks read for ranking A, by the class attribute of their element.
DETAIL_CLASSES = {"inter_faculty": "inter faculty", "total_faculty": "total faculty",
                  "total_inter": "total inter", "total_student": "total student"}
# Regions of countries that ranking A may not list.
REGION_PATCHES = {"Luxembourg": "Europe", "Russian Federation": "Europe"}
# Measures correlated across the matched rankings, in this order.
MEASURES = ["rank_a", "rank_b", "faculty_per_student", "intl_share", "staff_per_student",
            "intl_share_b", "students"]


def ranking_entries(docs: DataFrame, source: str, fields: list[str]) -> DataFrame:
    """Entries of one source's pages, numbered 1.. in (page, array index) order."""
    schema = T.StructType([T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in fields])))])
    pages = docs.filter(F.col("source") == source).select("page", F.from_json("body", schema)["data"].alias("data"))
    sizes = pages.select("page", F.coalesce(F.size("data"), F.lit(0)).alias("_n"))
    # One row per page: the offsets table is as small as the number of pages.
    from pyspark.sql.window import Window
    offsets = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("page")) - F.col("_n")).drop("_n")
    entries = pages.select("page", F.posexplode("data").alias("i", "e"))
    return (entries.join(F.broadcast(offsets), "page")
                   .select((F.col("_off") + F.col("i") + 1).cast("bigint").alias("position"), "e.*"))


def detail_number(html: str, css_class: str) -> F.Column:
    """Text of the first 'number' element inside the first element of exactly this class, as a double.

    The page's tags are read in order from that element on.  Tags of its own kind are counted up and
    down, so it ends at its own end tag however deep others are nested in it.  An element without a
    number gives null; it never borrows one from elsewhere on the page.
    """
    start = rf'(?s)<(\w++)\b[^>]*?\sclass\s*=\s*"{css_class}"[^>]*+>(.*+)'
    tags = F.regexp_extract_all(F.regexp_extract(html, start, 2), F.lit(r"<[^>]*+>[^<]*+"), 0)

    def read(state: F.Column, tag: F.Column) -> F.Column:
        over = (state["depth"] == 0) | state["text"].isNotNull()
        ends = tag.startswith("</")
        same = F.lower(F.regexp_extract(tag, r"^</?(\w*)", 1)) == state["tag"]
        step = F.when(over | ~same, 0).when(ends, -1).otherwise(1)
        number = ~over & tag.rlike(r'^<\w[^>]*?\sclass\s*=\s*"number"')
        text = F.when(number, F.regexp_extract(tag, r">([^<]*)$", 1)).otherwise(state["text"])
        return F.struct(state["tag"].alias("tag"), (state["depth"] + step).alias("depth"), text.alias("text"))

    first = F.struct(F.lower(F.regexp_extract(html, start, 1)).alias("tag"), F.lit(1).alias("depth"), F.lit(None).cast("string").alias("text"))
    text = F.aggregate(tags, first, read, lambda state: state["text"])
    return F.regexp_replace(text, r"[,\s]", "").try_cast("double")


def entries_a(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "ranking_docs")
    pages = read_table(spark, data_dir, "ranking_pages")
    a = ranking_entries(docs, "A", A_FIELDS)
    detail = pages.select("url", *[detail_number("html", cls).alias(name) for name, cls in DETAIL_CLASSES.items()])
    joined = a.join(detail, "url", "left")
    return joined.select(
        "position", F.col("title").alias("name"),
        F.regexp_replace("rank_display", "=", "").try_cast("int").alias("rank"),
        "country", "region", "url", *DETAIL_CLASSES.keys(),
        safe_ratio("total_faculty", "total_student").alias("faculty_per_student"),
        safe_ratio("total_inter", "total_student").alias("intl_share"))


def entries_b(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ranking_entries(read_table(spark, data_dir, "ranking_docs"), "B", B_FIELDS)
    ratio = parse_number("stats_student_staff_ratio")
    return b.select(
        "position", "name", "aliases",
        F.regexp_replace("rank", "=", "").try_cast("int").alias("rank"), "location",
        F.regexp_replace("stats_number_students", r"[,\s]", "").try_cast("bigint").alias("students"),
        F.when(ratio != 0, F.lit(1.0) / ratio).alias("staff_per_student"),
        parse_percent("stats_pc_intl_students").alias("intl_share"))


def name_match(a: DataFrame, b: DataFrame) -> DataFrame:
    left = a.select(normalize_name("name").alias("norm_name"), F.col("position").alias("position_a"),
                    F.col("name").alias("name_a"), F.col("rank").alias("rank_a"))
    right = b.select(normalize_name("name").alias("norm_name"), F.col("position").alias("position_b"),
                     F.col("name").alias("name_b"), F.col("rank").alias("rank_b"))
    return left.join(right, "norm_name").select(
        "norm_name", "position_a", "position_b", "name_a", "name_b", "rank_a", "rank_b")


def university_aliases(a: DataFrame, b: DataFrame) -> DataFrame:
    """(name, alias): ranking A's normalised names that B lacks but has with 'Univ' for 'University'."""
    own = a.select(normalize_name("name").alias("name")).distinct()
    other = b.select(normalize_name("name").alias("name")).distinct()
    short = W.cohort_complement(own, other, "name").select("name", F.replace("name", F.lit("University"), F.lit("Univ")).alias("alias"))
    return W.semi_join_keys(short, other.withColumnRenamed("name", "alias"), "alias").select("name", "alias")


def directory(a: DataFrame, b: DataFrame, aliases: DataFrame, region_patches: DataFrame) -> DataFrame:
    """Every school of either ranking, those of both in one row.

    ``aliases`` (name, alias) renames schools of A before they are matched.  Schools that only B has
    get the region that A gives their country, else that of ``region_patches`` (country, region).
    """
    named = a.select(F.col("position").alias("position_a"), F.col("name").alias("name_a"), F.col("rank").alias("rank_a"),
                     F.col("country").alias("country_a"), F.col("region").alias("region_a"),
                     normalize_name("name").alias("_own"), normalize_name("name").alias("_key"))
    left = W.recode_values(named, "_key", aliases)
    right = b.select(F.col("position").alias("position_b"), F.col("name").alias("name_b"), F.col("rank").alias("rank_b"),
                     "location", normalize_name("name").alias("_key"))
    in_both = F.col("position_a").isNotNull() & F.col("position_b").isNotNull()
    merged = left.join(right, "_key", "full").select(
        "*", F.coalesce("country_a", "location").alias("country"),
        F.when(in_both, F.when(F.col("_own") == F.col("_key"), "name").otherwise("alias")).alias("matched_by"))
    regions = a.filter("country IS NOT NULL AND region IS NOT NULL").groupBy("country").agg(F.min("region").alias("region"))
    found = W.join_left_lookup(merged, regions, "country", region_patches)
    region = F.when(F.col("position_a").isNotNull(), F.col("region_a")).otherwise(F.col("region"))
    return found.select("position_a", "position_b", F.coalesce("name_a", "name_b").alias("name"), "country",
                        region.alias("region"), "rank_a", "rank_b", "matched_by")


def fuse(matched: DataFrame) -> DataFrame:
    """Mean of rescaled positions; ties in the fused rank are found on integer position sums."""
    pa = RK.ordinal(matched, [F.asc_nulls_last("rank_a"), F.asc("position_a"), F.asc("position_b")], "_pa")
    pb = RK.ordinal(pa, [F.asc_nulls_last("rank_b"), F.asc("position_b"), F.asc("position_a")], "_pb")
    n = ST.scalar_aggregates(matched, n=F.count(F.lit(1)))["n"]
    scored = pb.withColumn("_sum", F.col("_pa") + F.col("_pb")).withColumn(
        "score", (RK.rescale("_pa", F.lit(n)) + RK.rescale("_pb", F.lit(n))) / 2)
    ordered = RK.ordinal(scored, [F.asc("_sum"), F.asc("position_a"), F.asc("position_b")], "_o")
    ranked = RK.min_rank(ordered, "_sum", "_o", "fused_rank")
    return ranked.select("position_a", "position_b", "norm_name", "score", F.col("fused_rank").cast("int"))


# ---------------------------------------------------------------- jobs

def ranking_entries_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries_a(spark, data_dir)


def ranking_entries_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries_b(spark, data_dir)


def ranking_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_match(entries_a(spark, data_dir), entries_b(spark, data_dir))


def school_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rankings merged into one directory; also writes the countries that are left without a region."""
    a, b = entries_a(spark, data_dir), entries_b(spark, data_dir)
    patches = spark.createDataFrame(list(REGION_PATCHES.items()), "country string, region string")
    store = StageStore.new_run(spark, "school_directory")
    schools = store.parquet("schools", directory(a, b, university_aliases(a, b), patches))
    store.parquet("countries_without_region", ST.value_counts(schools.filter("region IS NULL"), ["country"], "schools"))
    return schools


def fused_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuse(ranking_name_match(spark, data_dir))


def ratio_stats_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    a = entries_a(spark, data_dir)
    g = a.groupingSets([["region"], ["country"]], "region", "country").agg(
        F.grouping("region").alias("_gr"), F.count(F.lit(1)).alias("schools"),
        F.avg("faculty_per_student").alias("faculty_ratio_mean"),
        F.stddev_samp("faculty_per_student").alias("faculty_ratio_std"),
        F.avg("intl_share").alias("intl_share_mean"), F.stddev_samp("intl_share").alias("intl_share_std"))
    return g.select(
        F.when(F.col("_gr") == 0, "region").otherwise("country").alias("level"),
        F.when(F.col("_gr") == 0, F.col("region")).otherwise(F.col("country")).alias("group"),
        "schools", "faculty_ratio_mean", "faculty_ratio_std", "intl_share_mean", "intl_share_std")


def best_schools_by_ratio(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    a = entries_a(spark, data_dir)
    top = RK.top_k(a, [F.desc_nulls_last("faculty_per_student"), F.asc("position")], k)
    return top.select("rank", "position", "name", "faculty_per_student")


def _matched_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = entries_a(spark, data_dir), entries_b(spark, data_dir)
    m = name_match(a, b)
    return (m.join(a.select(F.col("position").alias("position_a"), "faculty_per_student", "intl_share"), "position_a")
             .join(b.select(F.col("position").alias("position_b"), "staff_per_student",
                            F.col("intl_share").alias("intl_share_b"), "students"), "position_b"))


def ranking_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _matched_measures(spark, data_dir).select(*[F.col(m).cast("double") for m in MEASURES])
    return ST.correlation_matrix(df, MEASURES)


def top_correlated_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    corr = ranking_correlations(spark, data_dir)
    order = F.create_map(*[x for i, m in enumerate(MEASURES) for x in (F.lit(m), F.lit(i))])
    upper = (corr.withColumn("_xi", order[F.col("x")]).withColumn("_yi", order[F.col("y")])
                 .filter((F.col("_xi") < F.col("_yi")) & F.col("coefficient").isNotNull()))
    top = RK.top_k(upper, [F.desc("coefficient"), F.asc("_xi"), F.asc("_yi")], k)
    return top.select("rank", "x", "y", "coefficient")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Ranking B's entries numbered in page order, with parsed counts and ratios.
RANKING_ENTRIES_B_SQL = """
WITH pages AS (
  SELECT page, from_json(body, '{"data": [{"name": "VARCHAR", "aliases": "VARCHAR", "rank": "VARCHAR",
      "location": "VARCHAR", "stats_number_students": "VARCHAR", "stats_student_staff_ratio": "VARCHAR",
      "stats_pc_intl_students": "VARCHAR"}]}').data AS data
  FROM ranking_docs WHERE source = 'B'),
entries AS (SELECT page, unnest(generate_series(1, len(data))) AS i, data FROM pages)
SELECT row_number() OVER (ORDER BY page, i) AS position, data[i].name AS name, data[i].aliases AS aliases,
       TRY_CAST(replace(data[i].rank, '=', '') AS INTEGER) AS rank, data[i].location AS location,
       TRY_CAST(regexp_replace(data[i].stats_number_students, '[,\\s]', '', 'g') AS BIGINT) AS students,
       CASE WHEN TRY_CAST(regexp_replace(data[i].stats_student_staff_ratio, '[=,\\s]', '', 'g') AS DOUBLE) <> 0
            THEN 1.0 / TRY_CAST(regexp_replace(data[i].stats_student_staff_ratio, '[=,\\s]', '', 'g') AS DOUBLE) END
         AS staff_per_student,
       TRY_CAST(regexp_replace(data[i].stats_pc_intl_students, '[%\\s]', '', 'g') AS DOUBLE) / 100.0 AS intl_share
FROM entries
"""

# Ranking A's entries with the four detail-page numbers: the first 'number' element after
# each block's class marker and before the next block marker.
RANKING_ENTRIES_A_SQL = r"""
WITH pages AS (
  SELECT page, from_json(body, '{"data": [{"title": "VARCHAR", "rank_display": "VARCHAR", "country": "VARCHAR",
      "region": "VARCHAR", "url": "VARCHAR"}]}').data AS data
  FROM ranking_docs WHERE source = 'A'),
entries AS (
  SELECT row_number() OVER (ORDER BY page, i) AS position, data[i] AS e
  FROM (SELECT page, data, unnest(generate_series(1, len(data))) AS i FROM pages)),
blocks AS (
  SELECT url, name, CASE WHEN instr(html, 'class="' || name || '"') = 0 THEN NULL
                         ELSE substr(html, instr(html, 'class="' || name || '"') + length(name) + 8) END AS rest
  FROM ranking_pages, (SELECT unnest(['inter faculty', 'total faculty', 'total inter', 'total student']) AS name)),
bounded AS (
  SELECT url, name,
         CASE WHEN rest IS NULL THEN NULL ELSE left(rest, coalesce(nullif(least(
           coalesce(nullif(instr(rest, 'class="inter faculty"'), 0), 1000000000),
           coalesce(nullif(instr(rest, 'class="total faculty"'), 0), 1000000000),
           coalesce(nullif(instr(rest, 'class="total inter"'), 0), 1000000000),
           coalesce(nullif(instr(rest, 'class="total student"'), 0), 1000000000)), 1000000000), length(rest) + 1) - 1) END AS part
  FROM blocks),
numbers AS (
  SELECT url, name,
         TRY_CAST(nullif(regexp_replace(regexp_extract(part, 'class\s*=\s*"number"[^>]*>([^<]*)', 1), '[,\s]', '', 'g'), '')
                  AS DOUBLE) AS v
  FROM bounded),
detail AS (
  SELECT url, max(v) FILTER (WHERE name = 'inter faculty') AS inter_faculty,
         max(v) FILTER (WHERE name = 'total faculty') AS total_faculty,
         max(v) FILTER (WHERE name = 'total inter') AS total_inter,
         max(v) FILTER (WHERE name = 'total student') AS total_student
  FROM numbers GROUP BY url)
SELECT position, e.title AS name, TRY_CAST(replace(e.rank_display, '=', '') AS INTEGER) AS rank, e.country AS country,
       e.region AS region, e.url AS url, inter_faculty, total_faculty, total_inter, total_student,
       CASE WHEN total_student <> 0 THEN total_faculty / total_student END AS faculty_per_student,
       CASE WHEN total_student <> 0 THEN total_inter / total_student END AS intl_share
FROM entries LEFT JOIN detail ON detail.url = e.url
"""

# Schools of both rankings paired by normalised name (cut at '(', no 'The ', no accents, ASCII letters).
RANKING_NAME_MATCH_SQL = r"""
WITH a AS (
  SELECT row_number() OVER (ORDER BY page, i) AS position, data[i].title AS name,
         TRY_CAST(replace(data[i].rank_display, '=', '') AS INTEGER) AS rank
  FROM (SELECT page, data, unnest(generate_series(1, len(data))) AS i FROM (
        SELECT page, from_json(body, '{"data": [{"title": "VARCHAR", "rank_display": "VARCHAR"}]}').data AS data
        FROM ranking_docs WHERE source = 'A'))),
b AS (
  SELECT row_number() OVER (ORDER BY page, i) AS position, data[i].name AS name,
         TRY_CAST(replace(data[i].rank, '=', '') AS INTEGER) AS rank
  FROM (SELECT page, data, unnest(generate_series(1, len(data))) AS i FROM (
        SELECT page, from_json(body, '{"data": [{"name": "VARCHAR", "rank": "VARCHAR"}]}').data AS data
        FROM ranking_docs WHERE source = 'B'))),
na AS (SELECT *, regexp_replace(strip_accents(replace(split_part(name, '(', 1), 'The ', '')), '[^A-Za-z]', '', 'g') AS norm_name FROM a),
nb AS (SELECT *, regexp_replace(strip_accents(replace(split_part(name, '(', 1), 'The ', '')), '[^A-Za-z]', '', 'g') AS norm_name FROM b)
SELECT na.norm_name, na.position AS position_a, nb.position AS position_b, na.name AS name_a, nb.name AS name_b,
       na.rank AS rank_a, nb.rank AS rank_b
FROM na JOIN nb USING (norm_name)
"""

# Fused rank of matched schools from the sums of their two sorted positions.
FUSED_RANKING_SQL = f"""
WITH m AS ({RANKING_NAME_MATCH_SQL}),
p AS (SELECT *, row_number() OVER (ORDER BY rank_a NULLS LAST, position_a, position_b) AS pa,
             row_number() OVER (ORDER BY rank_b NULLS LAST, position_b, position_a) AS pb,
             count(*) OVER () AS n FROM m)
SELECT position_a, position_b, norm_name,
       CASE WHEN n > 1 THEN ((pa - 1) / (n - 1) + (pb - 1) / (n - 1)) / 2 ELSE 0.0 END AS score,
       CAST(rank() OVER (ORDER BY pa + pb) AS INTEGER) AS fused_rank
FROM p
"""

# Mean and sample deviation of the two ratios per region and per country.
RATIO_STATS_BY_REGION_SQL = f"""
WITH ea AS ({RANKING_ENTRIES_A_SQL})
SELECT 'region' AS level, region AS "group", count(*) AS schools, avg(faculty_per_student) AS faculty_ratio_mean,
       stddev_samp(faculty_per_student) AS faculty_ratio_std, avg(intl_share) AS intl_share_mean,
       stddev_samp(intl_share) AS intl_share_std
FROM ea GROUP BY region
UNION ALL
SELECT 'country', country, count(*), avg(faculty_per_student), stddev_samp(faculty_per_student), avg(intl_share),
       stddev_samp(intl_share)
FROM ea GROUP BY country
"""

# The ten schools with the most faculty per student.
BEST_SCHOOLS_BY_RATIO_SQL = f"""
WITH ea AS ({RANKING_ENTRIES_A_SQL})
SELECT CAST(row_number() OVER (ORDER BY faculty_per_student DESC NULLS LAST, position) AS INTEGER) AS rank,
       position, name, faculty_per_student
FROM ea ORDER BY faculty_per_student DESC NULLS LAST, position LIMIT 10
"""
