"""Models learned from the study's reviews: who was paid in goods, and what explains a rating.

Both are linear models over hashed words and product columns, so neither a vocabulary nor a row
passes through the driver.  They are fitted on the training reviews; the validation reviews choose
how strongly weights are held down.  Jobs are ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator, RegressionEvaluator
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import classify as C
from reviewlens.plans.reviews import ReviewStudy
from reviewlens.sources.stages import StageStore

TEXT_SLOTS, COLUMN_SLOTS = 2 ** 15, 2 ** 10
PENALTIES = [0.001, 0.01]
#: Product columns and the month, as numbers of like size or as categories (SQL expressions).
PRODUCT_FEATURES = {
    "price": "log1p(price) / 5", "sales_rank": "log1p(sales_rank) / 10", "ranked": "string(sales_rank IS NOT NULL)",
    "main_category": "main_category", "month": "string(month)"}
#: What else a review says about itself.
REVIEW_FEATURES = {
    "overall": "string(overall)", "length": "log1p(word_count) / 5", "compound": "compound_score",
    "helpful": "helpful_ratio", "price_tier": "string(price_tier)"}


def feature_stages(columns: list[str]) -> list:
    """Stages from ``_terms`` and ``columns`` to ``features``; missing numbers and categories add nothing."""
    return [HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=TEXT_SLOTS, binary=True),
            IDF(inputCol="_tf", outputCol="_idf"), Normalizer(inputCol="_idf", outputCol="_text"),
            FeatureHasher(inputCols=columns, outputCol="_columns", numFeatures=COLUMN_SLOTS),
            VectorAssembler(inputCols=["_text", "_columns"], outputCol="features")]


def model_rows(reviews: DataFrame, label: str, features: dict[str, str], seed: int = 42) -> DataFrame:
    """(review_id, split, _label, _terms and the feature columns, named with an underscore)."""
    return C.split_rows(reviews, "review_id", seed).select(
        "review_id", "split", F.col(label).cast("double").alias("_label"), C.terms("reviewText").alias("_terms"),
        *[F.expr(value).alias(f"_{name}") for name, value in features.items()])


def fit_with_validation(rows: DataFrame, features: dict[str, str], estimator: Estimator, judge: Evaluator) -> PipelineModel | None:
    """The best model by ``judge`` on the validation rows; None without training rows.

    The first penalty wins where the validation rows can't tell the models apart.
    """
    train = rows.filter(F.col("split") == "train")
    if train.isEmpty():
        return None
    prepared = Pipeline(stages=feature_stages([f"_{name}" for name in features])).fit(train)
    ready = prepared.transform(rows).select("split", "_label", "features").persist()
    valid = ready.filter(F.col("split") == "valid")
    judged = valid.select("_label").distinct().count() > 1
    best, best_value = None, None
    for penalty in PENALTIES if judged else PENALTIES[:1]:
        model = estimator.copy({estimator.regParam: penalty}).fit(ready.filter(F.col("split") == "train"))
        value = judge.evaluate(model.transform(valid)) if judged else 0.0
        if best is None or (value > best_value) == judge.isLargerBetter() and value != best_value:
            best, best_value = model, value
    ready.unpersist()
    return PipelineModel(stages=[*prepared.stages, best])


def incentive_scores(scored: DataFrame, store: StageStore) -> DataFrame:
    """(review_id, split, incentivized, score): how likely each review was written for a free or cheap product.

    Learned from the flags of the training reviews, from text and columns alone.  Saves the model, and
    the reviews without a flag that score 0.5 or more.  Without training reviews every score is 0.
    """
    features = PRODUCT_FEATURES | REVIEW_FEATURES
    rows = model_rows(scored, "incentivized", features)
    estimator = LogisticRegression(labelCol="_label", maxIter=20, standardization=False)
    model = fit_with_validation(rows, features, estimator, BinaryClassificationEvaluator(labelCol="_label"))
    score = F.lit(0.0)
    if model is not None:
        model.write().save(store.path("incentive_model"))
        rows, score = model.transform(rows), vector_to_array("probability")[1]
    out = store.parquet("incentive_scores", rows.select(
        "review_id", "split", (F.col("_label") == 1).alias("incentivized"), score.alias("score")))
    missed = out.filter(~F.col("incentivized") & (F.col("score") >= 0.5)).select("review_id", "score")
    store.parquet("unflagged_incentivized", scored.join(missed, "review_id"))
    return out


def rating_predictions(reviews: DataFrame, store: StageStore) -> DataFrame:
    """(review_id, split, overall, predicted): ratings from text, price, sales rank, category and month.

    Saves the model.  Reviews without a rating are left out.  Without training reviews the middle of
    the scale is predicted.
    """
    rows = model_rows(reviews.filter(F.col("overall").isNotNull()), "overall", PRODUCT_FEATURES)
    estimator = LinearRegression(labelCol="_label", maxIter=20, standardization=False, solver="l-bfgs")
    model = fit_with_validation(rows, PRODUCT_FEATURES, estimator, RegressionEvaluator(labelCol="_label", metricName="mse"))
    predicted = F.lit(3.0)
    if model is not None:
        model.write().save(store.path("rating_model"))
        rows, predicted = model.transform(rows), F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("prediction")))
    return store.parquet("rating_predictions", rows.select(
        "review_id", "split", F.col("_label").alias("overall"), predicted.alias("predicted")))


def learn_incentivized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incentivized reviews that the word-pair rules miss, with a model learned from those they flag."""
    store = StageStore.new_run(spark, "learn_incentivized_reviews")
    return incentive_scores(store.parquet("scored", ReviewStudy(spark, data_dir).scored), store)


def predict_review_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """See how far text, price, sales rank, category and season explain the star rating."""
    store = StageStore.new_run(spark, "predict_review_rating")
    return rating_predictions(store.parquet("filtered", ReviewStudy(spark, data_dir).filtered), store)
