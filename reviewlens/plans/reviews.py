"""The review study: from the raw review feed and product dump to the flagged cohorts.

Stages (each a DataFrame; ``ReviewStudy`` wires them lazily so Catalyst sees one plan):

1. ``enrich_review_rows``   clean the feed, add UTC date parts, tokens, helpfulness, sentiment.
2. ``enrich_product_rows``  parse the dump, quarantine bad lines, add tier, category, sales rank.
3. ``join_review_products`` inner join on asin (the hot product is split by adaptive skew join).
4. ``keep_priced_categorized`` keep priced, categorised products (pushed below the join).
5. ``add_bigrams``          lower-cased lemmas without stop words and their adjacent pairs.
6. ``add_flags``            incentivized when a pair equals a disclosure rule.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import scalar as S
from reviewlens.operators import text as X
from reviewlens.operators.lookup import ArrayLookup
from reviewlens.sources.product_lines import read_product_lines, split_product_lines
from reviewlens.sources.stages import StageStore
from reviewlens.sources.tables import read_table

ENRICHED_REVIEW_COLUMNS = [
    "review_id", "asin", "reviewerID", "overall", "reviewText", "unixReviewTime", "review_ts",
    "day", "month", "year", "tokens", "word_count", "helpful_pos", "helpful_tot", "helpful_ratio",
    "positive_score", "negative_score", "neutral_score", "compound_score"]
PRODUCT_COLUMNS = ["asin", "title", "price", "price_tier", "categories", "main_category",
                   "sales_rank_category", "sales_rank", "brand"]
JOINED_COLUMNS = ENRICHED_REVIEW_COLUMNS + PRODUCT_COLUMNS[1:]

# A review text that is empty or only white space (ASCII, Unicode separators, NEL, 0x1c-0x1f).
BLANK_TEXT = r"^[\t\n\x{0b}\f\r \p{Z}\x{85}\x{1c}-\x{1f}]*$"


# ---------------------------------------------------------------- reviews

def readable_reviews(raw: DataFrame) -> DataFrame:
    """Drop rows without text or review time."""
    blank = F.col("reviewText").rlike(BLANK_TEXT)
    has_text = F.col("reviewText").isNotNull() & ~blank
    has_time = F.col("unixReviewTime").isNotNull() & (F.col("unixReviewTime") != 0)
    return raw.filter(has_text & has_time)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Readable reviews; exact redeliveries collapse to one row per id."""
    return readable_reviews(raw).dropDuplicates(["review_id"])


def add_review_features(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Date parts, tokens, word count, helpfulness and sentiment of cleaned reviews."""
    df = reviews.withColumns(S.date_parts("unixReviewTime"))
    df = df.withColumn("tokens", S.tokenize("reviewText"))
    df = df.withColumn("word_count", F.size("tokens").cast("bigint"))
    df = df.withColumns(S.helpfulness("helpful"))
    df = X.sentiment_scores(df, "review_id", "reviewText", lexicon)
    return df


def enrich_review_rows(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cleaned and enriched reviews."""
    return add_review_features(clean_reviews(raw), lexicon).select(*ENRICHED_REVIEW_COLUMNS)


# ---------------------------------------------------------------- products

def main_category(df: DataFrame, category_map: DataFrame, id_col: str = "asin") -> DataFrame:
    """Mapped value of the first category name, in list order, that the map holds."""
    lookup = ArrayLookup(category_map, "category", ["main_category"])
    flat = df.withColumn("_flat", F.flatten("categories"))
    found = lookup.apply(flat, id_col, "_flat", "_main")
    first = F.get(F.filter(F.transform("_main", lambda m: m["main_category"]), lambda m: m.isNotNull()), 0)
    return found.withColumn("main_category", first).drop("_flat", "_main")


def enrich_product_rows(good: DataFrame, category_map: DataFrame) -> DataFrame:
    """Products of the parsed lines, one per asin; the first line in text order wins."""
    first_entry = F.get(F.map_entries("salesRank"), 0)
    fields = good.select(
        "asin", "line", "title", "price", "categories", "brand",
        first_entry["key"].alias("sales_rank_category"), first_entry["value"].alias("sales_rank"))
    keep = ["title", "price", "categories", "brand", "sales_rank_category", "sales_rank"]
    one = (fields.groupBy("asin")
           .agg(F.min_by(F.struct(*keep), F.col("line")).alias("p"))
           .select("asin", "p.*"))
    one = one.withColumn("price_tier", S.price_tier("price"))
    one = main_category(one, category_map)
    return one.select(*PRODUCT_COLUMNS)


# ---------------------------------------------------------------- join, filter, flags

def join_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return reviews.join(products, "asin", "inner").select(*JOINED_COLUMNS)


def keep_priced_categorized(joined: DataFrame) -> DataFrame:
    priced = F.col("price").isNotNull() & (F.col("price") > 0)
    categorized = F.col("main_category").isNotNull() & (F.col("main_category") != "")
    return joined.filter(priced & categorized)


def add_bigrams(df: DataFrame, stop_words: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Adds ``tagged`` (token, tag, word_class, lemma), ``lemmas`` and ``bigrams``."""
    df = X.tag_tokens(df, "review_id", "tokens", stop_words, word_forms, "tagged")
    df = df.withColumn("lemmas", F.transform("tagged", lambda t: t["lemma"]))
    return df.withColumn("bigrams", X.adjacent_pairs("lemmas"))


def add_flags(df: DataFrame, rules: DataFrame) -> DataFrame:
    return X.flag_bigrams(df, "review_id", "bigrams", rules)


# ---------------------------------------------------------------- the chain

class ReviewStudy:
    """Lazily wired stages of the review study over one data folder.

    With a ``store``, every stage is written once as a Parquet stage table and read back,
    which both hands the tables to other jobs and cuts the lineage between stages.  ``reviews`` and
    ``products`` take the place of the folder's raw reviews and of the products of its metadata.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: StageStore | None = None,
                 reviews: DataFrame | None = None, products: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store
        self._given_reviews, self._given_products = reviews, products

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        return self.store.parquet(name, df) if self.store else df

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.table("product_reviews") if self._given_reviews is None else self._given_reviews

    @cached_property
    def enriched_reviews(self) -> DataFrame:
        return self._stage("enriched_reviews",
                           enrich_review_rows(self.raw_reviews, self.table("word_lexicon")))

    @cached_property
    def _products(self) -> tuple[DataFrame, DataFrame]:
        parsed = self._stage("parsed_product_lines", read_product_lines(self.table("product_lines")))
        good, rejects = split_product_lines(parsed)
        products = enrich_product_rows(good, self.table("category_map"))
        if self.store:
            rejects = self.store.parquet("product_line_rejects", rejects)
        return self._stage("products", products), rejects

    @property
    def products(self) -> DataFrame:
        return self._products[0] if self._given_products is None else self._given_products

    @property
    def rejects(self) -> DataFrame:
        return self._products[1]

    @cached_property
    def joined(self) -> DataFrame:
        return self._stage("joined", join_review_products(self.enriched_reviews, self.products))

    @cached_property
    def filtered(self) -> DataFrame:
        if self.store:
            return self._stage("filtered", keep_priced_categorized(self.joined))
        # Without stages, reviews of other products go first.  Redeliveries go last, which spreads the reviews
        # by their ids, so that the work on the texts of a much reviewed product is shared by many tasks.
        kept = readable_reviews(self.raw_reviews).join(keep_priced_categorized(self.products), "asin").dropDuplicates(["review_id"])
        return add_review_features(kept, self.table("word_lexicon")).select(*JOINED_COLUMNS)

    def with_flags(self, df: DataFrame) -> DataFrame:
        return add_flags(add_bigrams(df, self.table("stop_words"), self.table("word_forms")),
                         self.table("disclosure_rules"))

    @cached_property
    def tagged_filtered(self) -> DataFrame:
        """Filtered reviews with tagged tokens, lemmas and bigrams (no flags)."""
        return add_bigrams(self.filtered, self.table("stop_words"), self.table("word_forms"))

    @cached_property
    def bigrams(self) -> DataFrame:
        return self._stage("bigrams", self.tagged_filtered.select("review_id", "lemmas", "bigrams"))

    @cached_property
    def flags(self) -> DataFrame:
        return self._stage("flags", add_flags(self.bigrams, self.table("disclosure_rules")).select("review_id", "incentivized", "matched"))

    @cached_property
    def scored(self) -> DataFrame:
        """Filtered reviews with the incentive flag and the rules that they match."""
        df = self.with_flags(self.filtered)
        if self.store:
            df = self.store.parquet("scored", df)
            self.store.parquet("bigrams", df.select("review_id", "lemmas", "bigrams"))
            self.store.parquet("flags", df.select("review_id", "incentivized", "matched"))
            self.store.parquet("incentivized_reviews", df.filter("incentivized").select(*JOINED_COLUMNS, "matched"))
        return df
