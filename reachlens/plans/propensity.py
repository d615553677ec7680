"""Conversion propensity and spending segments with Spark ML.

Propensity: every mart row of a campaign that ended before the scored campaign
starts is a training example.  Features are the customer's profile, the
length of the campaign and all valid spending before it, so no example looks
at its own outcome.  A logistic regression, trained on the executors, then
scores the scored campaign's audience.

Segments: customers are clustered with k-means on how their valid spending is
shared out over merchant categories and on the share paid in instalments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.plans.marts import AMOUNT_SUM
from reachlens.session import written

PROFILE_CATEGORIES = ("gender", "risk_segment", "income_range", "customer_status")
NUMBERS = ("age", "cards", "campaign_days", "activity", "relative_activity", "installment_activity", "spend")


def earlier_activity(mart: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per mart row: valid transactions, three-instalment ones and spend before the campaign starts.

    Transactions are first summed per customer and the first campaign start
    after them, so that a customer's history meets each campaign in a few rows.
    """
    # one date per campaign, from a list that is maintained by hand
    starts = sorted(r.start_date for r in mart.select("start_date").distinct().collect())
    following = F.array_min(F.filter(F.array(*map(F.lit, starts)).cast("array<date>"),
                                     lambda start: start > F.col("transaction_day")))
    summed = (transactions.filter(F.col("is_valid_transaction")).select(
        "customer_id", "amount", "is_3_installments", following.alias("counts_from"))
        .filter(F.col("customer_id").isNotNull() & F.col("counts_from").isNotNull())
        .groupBy("customer_id", "counts_from")
        .agg(F.count("*").alias("txn"), F.count_if("is_3_installments").alias("txn_3"), F.sum("amount").alias("amount")))
    pairs = mart.select("campaign_id", "customer_id", "start_date")
    return (pairs.join(summed, "customer_id").filter(F.col("counts_from") <= F.col("start_date"))
            .groupBy("campaign_id", "customer_id")
            .agg(*[F.sum(c).cast("double").alias(c) for c in ("txn", "txn_3", "amount")]))


def propensity_features(mart: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per mart row: outcome, profile, campaign length and earlier activity.

    Early campaigns have less history before them, so activity is also given
    relative to the average customer of the same campaign.
    """
    profile = customers.select("customer_id", *[F.coalesce(c, F.lit("missing")).alias(c) for c in PROFILE_CATEGORIES],
                               F.coalesce("age_years", F.lit(-1)).cast("double").alias("age"),
                               F.col("num_cards").cast("double").alias("cards"))
    key = ["campaign_id", "customer_id"]
    rows = (mart.select(*key, "start_date", "end_date", F.col("is_converted").cast("double").alias("label"))
            .join(earlier_activity(mart, transactions), key, "left").fillna(0.0, ["txn", "txn_3", "amount"])
            .join(profile, "customer_id"))
    usual = rows.groupBy("campaign_id").agg(F.avg("txn").alias("usual"))
    return rows.join(usual, "campaign_id").select(
        *key, "start_date", "end_date", "label", *PROFILE_CATEGORIES, "age", "cards",
        (F.datediff("end_date", "start_date") + 1).cast("double").alias("campaign_days"),
        F.log1p("txn").alias("activity"), F.log1p(F.coalesce(F.try_divide("txn", "usual"), F.lit(0.0))).alias("relative_activity"),
        F.log1p("txn_3").alias("installment_activity"), F.log1p("amount").alias("spend"))


def _propensity_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in PROFILE_CATEGORIES]
    encoded = [f"{c}_vec" for c in PROFILE_CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(PROFILE_CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, *NUMBERS], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.3),
    ])


def conversion_propensity(mart: DataFrame, customers: DataFrame, transactions: DataFrame,
                          campaign_id: str) -> DataFrame:
    """Score one campaign's audience with a model trained on campaigns that ended before it.

    Returns campaign_id, customer_id, propensity (probability of converting,
    NULL if no campaign ended before) and the observed outcome
    ``is_converted``.  The features are stored first, as fitting reads them
    several times.
    """
    features = written(propensity_features(mart, customers, transactions), "propensity_features")
    scored = features.filter(F.col("campaign_id") == F.lit(campaign_id))
    campaign = scored.select("start_date").first()
    train = features.filter(F.col("end_date") < F.lit(campaign.start_date if campaign else None))
    outcome = (F.col("label") == 1.0).alias("is_converted")
    if train.isEmpty():
        return scored.select("campaign_id", "customer_id", F.lit(None).cast("double").alias("propensity"), outcome)
    return _propensity_pipeline().fit(train).transform(scored).select(
        "campaign_id", "customer_id", vector_to_array("probability")[1].alias("propensity"), outcome)


def spend_profile(customers: DataFrame, transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per known customer with valid spending: totals, and spend per merchant category.

    Merchants that are missing or unknown form a category of their own, named ''.
    Customers are looked up last: before, all sums would share the tasks of
    that lookup, and their memory.
    """
    installments = F.when(F.col("installments") > 1, F.col("amount"))
    per_merchant = (transactions.filter(F.col("is_valid_transaction"))
                    .groupBy("customer_id", "merchant_id")
                    .agg(F.count("*").alias("num_txn"), F.sum("amount").alias("spend"),
                         F.sum(installments).alias("in_installments")))
    category = F.coalesce("merchant_category", F.lit("")).alias("category")
    per_category = (per_merchant
                    .join(merchants.select("merchant_id", "merchant_category"), "merchant_id", "left")
                    .groupBy("customer_id", category)
                    .agg(*[F.sum(c).alias(c) for c in ("num_txn", "spend", "in_installments")]))
    per_customer = per_category.groupBy("customer_id").agg(
        F.sum("num_txn").alias("num_txn"), F.sum("spend").cast(AMOUNT_SUM).alias("valid_spend"),
        F.coalesce(F.sum("in_installments"), F.lit(0)).cast("double").alias("in_installments"),
        F.map_from_entries(F.collect_list(F.struct("category", F.col("spend").cast("double")))).alias("per_category"))
    # a semi join would be moved before the sums
    return per_customer.join(customers.select("customer_id").distinct(), "customer_id")


def customer_spend_segments(customers: DataFrame, transactions: DataFrame, merchants: DataFrame, k: int = 5,
                            restarts: int = 6) -> DataFrame:
    """Assign every customer with valid spending to one of the segments 1 to ``k``.

    A customer is a point: the share of spend paid in instalments, and the
    share spent in each category, unscaled.  There is one coordinate for every
    category, as there is in each centre that the driver keeps.  The best of
    several starts is taken.  With no more than ``k`` different points, each
    is its own segment.
    """
    profile = written(spend_profile(customers, transactions, merchants), "spend_profile")
    categories = sorted(r.category for r in profile.select(
        F.explode(F.map_keys("per_category")).alias("category")).distinct().collect())
    total = F.col("valid_spend").cast("double")
    share = F.col("in_installments") / total
    spent = F.transform(F.array(*map(F.lit, categories)), lambda c: F.coalesce(
        F.try_element_at("per_category", c), F.lit(0.0)) / total)
    points = written(profile.select("customer_id", "num_txn", "valid_spend", share.alias("installment_share"),
                                    F.concat(F.array(share), spent).alias("point")), "spend_points")
    columns = ["customer_id", "segment", "num_txn", "valid_spend", "installment_share"]
    different = points.select("point").distinct().limit(k + 1)
    if different.count() <= k:
        numbered = different.withColumn("segment", F.row_number().over(Window.orderBy("point")))
        return points.join(numbered, "point").select(columns)
    table = points.withColumn("features", array_to_vector("point"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, predictionCol="nearest").fit(table) for seed in range(restarts)]
    best = min(models, key=lambda m: (min(m.summary.clusterSizes) == 0 or m.summary.k < k, m.summary.trainingCost))
    return best.transform(table).withColumn("segment", F.col("nearest") + 1).select(columns)
