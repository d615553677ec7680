"""Analyses built on the dimensions, facts and conversion mart.

All of them reduce data before widening it: facts are filtered and
aggregated per key first, and only the small aggregates are joined to the
dimensions.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.columns import hours_between, rate_pct
from reachlens.operators.frames import keep_top, rank_within
from reachlens.plans.marts import AMOUNT_SUM, attributed_transactions
from reachlens.plans.reports import for_campaign



def _zero() -> F.Column:
    return F.lit(0).cast(AMOUNT_SUM)


def _valid(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("is_valid_transaction"))


def _exact_sum(c: str | F.Column) -> F.Column:
    return F.sum(c).cast(AMOUNT_SUM)


def customer_activity_summary(customers: DataFrame, transactions: DataFrame,
                              mart: DataFrame) -> DataFrame:
    """One row per customer: cards, valid spending, merchants used, campaigns reached."""
    spend = (_valid(transactions).filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("num_valid_txn"),
                  _exact_sum("amount").alias("valid_amount"),
                  F.min("transaction_date").alias("first_valid_at"),
                  F.max("transaction_date").alias("last_valid_at"),
                  F.count_distinct("merchant_id").alias("distinct_merchants")))
    reached = mart.groupBy("customer_id").agg(F.count_distinct("campaign_id").alias("campaigns_reached"))
    joined = (customers.select("customer_id", "num_cards")
              .join(spend, "customer_id", "left")
              .join(reached, "customer_id", "left"))
    return joined.select(
        "customer_id", "num_cards",
        F.coalesce("num_valid_txn", F.lit(0)).cast("long").alias("num_valid_txn"),
        F.coalesce("valid_amount", _zero()).alias("valid_amount"),
        "first_valid_at", "last_valid_at",
        F.coalesce("distinct_merchants", F.lit(0)).cast("long").alias("distinct_merchants"),
        F.coalesce("campaigns_reached", F.lit(0)).cast("long").alias("campaigns_reached"),
    )


def with_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attach the merchant's category; NULL for unknown or missing merchants."""
    categories = merchants.select("merchant_id", "merchant_category")
    return transactions.join(categories, "merchant_id", "left")


def monthly_spend_by_category(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Valid spending per calendar month and merchant category."""
    valid = with_category(_valid(transactions), merchants)
    return (valid.groupBy(F.trunc("transaction_day", "month").alias("month"), "merchant_category")
                 .agg(F.count(F.lit(1)).alias("num_txn"),
                      _exact_sum("amount").alias("amount"),
                      F.count_distinct("customer_id").alias("customers")))


def installment_mix_by_month(transactions: DataFrame) -> DataFrame:
    """Valid purchases per month and number of instalments, with the month's share."""
    valid = _valid(transactions).withColumn(
        "month", F.trunc(F.col("transaction_date").cast("date"), "month"))
    per_value = valid.groupBy("month", "installments").agg(
        F.count(F.lit(1)).alias("num_txn"), _exact_sum("amount").alias("amount"))
    per_month = valid.groupBy("month").agg(F.count(F.lit(1)).alias("_month_txn"))
    return (per_value.join(per_month, "month", "inner")
                     .select("month", "installments", "num_txn", "amount",
                             rate_pct("num_txn", "_month_txn").alias("share_pct")))


def campaign_daily_funnel(fact_events: DataFrame) -> DataFrame:
    """Distinct known customers sent, opened and clicked per campaign and day."""
    known = (fact_events.filter(F.col("campaign_exists") & F.col("customer_exists")
                                & F.col("event_day").isNotNull())
             .select("campaign_id", "event_day", "customer_id", "event_type"))
    per_customer = known.groupBy("campaign_id", "event_day", "customer_id").agg(
        F.bool_or(F.col("event_type") == "sent").alias("_sent"),
        F.bool_or(F.col("event_type") == "opened").alias("_opened"),
        F.bool_or(F.col("event_type") == "clicked").alias("_clicked"))
    return per_customer.groupBy("campaign_id", "event_day").agg(
        F.count(F.when(F.col("_sent"), 1)).alias("sent"),
        F.count(F.when(F.col("_opened"), 1)).alias("opened"),
        F.count(F.when(F.col("_clicked"), 1)).alias("clicked"))


def campaign_daily_attribution(audience: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per campaign and day of its window: attributed purchases and converting customers.

    The daily curve of a campaign's attributed three-instalment spend shows
    how conversion builds up while a campaign runs.
    """
    claims = attributed_transactions(audience, transactions)
    return claims.groupBy("campaign_id", "transaction_day").agg(
        F.count(F.lit(1)).alias("num_txn"),
        _exact_sum("amount").alias("amount"),
        F.count_distinct("customer_id").alias("customers"))


def campaign_overlap_attribution(audience: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transactions claimed as a conversion by two or more campaigns.

    A transaction belongs to one customer, and each customer is in at most
    one audience pair per campaign, so the campaigns of a transaction are
    bounded by the fixed campaign list.
    """
    claims = attributed_transactions(audience, transactions)
    per_txn = claims.groupBy("transaction_id").agg(
        F.count_distinct("campaign_id").alias("num_campaigns"),
        F.sort_array(F.collect_set("campaign_id")).alias("campaigns"),
        F.max("amount").alias("amount"))
    return per_txn.filter(F.col("num_campaigns") >= 2)


def campaign_reach_overlap(audience: DataFrame) -> DataFrame:
    """Shared reached customers and Jaccard index for every pair of campaigns.

    Customers are first reduced to their set of campaigns, and identical sets
    are counted together; pairs are expanded only from those counted sets,
    so the work never grows with the pairs inside a large group.
    """
    per_customer = audience.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("campaign_id")).alias("reached"))
    per_set = per_customer.groupBy("reached").agg(F.count(F.lit(1)).alias("customers"))
    pairs = per_set.select(
        "customers",
        F.explode(F.flatten(F.transform(
            "reached",
            lambda a, i: F.transform(F.slice("reached", i + 2, F.size("reached")),
                                     lambda b: F.struct(a.alias("campaign_a"), b.alias("campaign_b"))),
        ))).alias("pair"))
    shared = (pairs.groupBy(F.col("pair.campaign_a").alias("campaign_a"),
                            F.col("pair.campaign_b").alias("campaign_b"))
                   .agg(F.sum("customers").cast("long").alias("shared_customers")))
    reach = audience.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_n"))
    reach_a = reach.select(F.col("campaign_id").alias("campaign_a"), F.col("_n").alias("_na"))
    reach_b = reach.select(F.col("campaign_id").alias("campaign_b"), F.col("_n").alias("_nb"))
    joined = shared.join(reach_a, "campaign_a").join(reach_b, "campaign_b")
    union = F.col("_na") + F.col("_nb") - F.col("shared_customers")
    return joined.select("campaign_a", "campaign_b", "shared_customers",
                         (F.col("shared_customers").cast("double") / union).alias("jaccard"))


def category_lift_during_campaign(audience: DataFrame, transactions: DataFrame,
                                  merchants: DataFrame, campaign_id: str,
                                  days: int = 21) -> DataFrame:
    """Per category: audience spending per day before versus during one campaign."""
    pairs = for_campaign(audience, campaign_id).select(
        F.col("customer_id").alias("_aud_customer"), "start_date", "end_date")
    valid = _valid(transactions).select("customer_id", "merchant_id", "transaction_day", "amount")
    day = F.col("transaction_day")
    joined = pairs.join(valid, (pairs["_aud_customer"] == valid["customer_id"])
                        & (day >= F.date_sub("start_date", days)) & (day <= F.col("end_date")))
    pre = day < F.col("start_date")
    labelled = with_category(joined, merchants)
    per_category = labelled.groupBy("merchant_category").agg(
        _exact_sum(F.when(pre, F.col("amount")).otherwise(_zero())).alias("pre_amount"),
        _exact_sum(F.when(~pre, F.col("amount")).otherwise(_zero())).alias("during_amount"),
        F.max(F.datediff("end_date", "start_date") + 1).alias("_during_days"))
    pre_daily = F.col("pre_amount").cast("double") / F.lit(float(days))
    during_daily = F.col("during_amount").cast("double") / F.col("_during_days").cast("double")
    return per_category.select(
        "merchant_category", "pre_amount", "during_amount",
        pre_daily.alias("pre_daily"), during_daily.alias("during_daily"),
        F.when(pre_daily != 0, during_daily / pre_daily).alias("lift"))


def top_customers_by_attributed_amount(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` converted customers with the largest attributed spend per campaign."""
    converted = mart.filter(F.col("is_converted"))
    ranked = rank_within(converted, ["campaign_id"],
                         [F.desc("amount_3cuota_clp"), F.asc("customer_id")], k,
                         rank_name="rank_in_campaign")
    return ranked.select("campaign_id", F.col("rank_in_campaign").cast("int"), "customer_id",
                         "amount_3cuota_clp", "num_valid_3cuota_txn")


def refund_rate_by_merchant(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Approved purchases against approved refunds per known merchant."""
    usable = transactions.filter((F.col("transaction_status") == "approved")
                                 & ~F.col("is_invalid_amount") & ~F.col("is_invalid_date")
                                 & F.col("transaction_type").isin("purchase", "refund"))
    is_purchase = F.col("transaction_type") == "purchase"
    per_merchant = usable.groupBy("merchant_id").agg(
        F.count(F.when(is_purchase, 1)).alias("purchases"),
        _exact_sum(F.when(is_purchase, F.col("amount")).otherwise(_zero())).alias("purchase_amount"),
        F.count(F.when(~is_purchase, 1)).alias("refunds"),
        _exact_sum(F.when(~is_purchase, F.col("amount")).otherwise(_zero())).alias("refund_amount"))
    known = per_merchant.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
    return known.withColumn("refund_rate_pct", rate_pct("refund_amount", "purchase_amount"))


def card_portfolio_by_region(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards per holder region, card type and status; NULL groups kept."""
    regions = customers.select("customer_id", "region")
    return (cards.join(regions, "customer_id", "left")
                 .groupBy("region", "card_type", "status")
                 .agg(F.count(F.lit(1)).alias("cards")))


def retarget_unconverted_audience(mart: DataFrame, fact_events: DataFrame,
                                  customers: DataFrame, campaign_id: str) -> DataFrame:
    """Interacting but unconverted customers of one campaign, with their last channel."""
    targets = (for_campaign(mart, campaign_id)
               .filter(F.col("has_interacted") & ~F.col("is_converted"))
               .select("customer_id", "first_sent_at"))
    reactions = (for_campaign(fact_events, campaign_id)
                 .filter(F.col("event_type").isin("opened", "clicked")
                         & F.col("event_date").isNotNull())
                 .select("customer_id", "event_date", "channel"))
    last = keep_top(reactions, "customer_id",
                    [F.desc("event_date"), F.asc_nulls_last("channel")])
    return (targets.join(last.select("customer_id", F.col("channel").alias("last_channel")),
                         "customer_id", "left")
                   .join(customers.select("customer_id", "risk_segment"), "customer_id", "left")
                   .select("customer_id", "risk_segment", "first_sent_at", "last_channel"))


def organic_conversion_baseline(campaigns: DataFrame, customers: DataFrame, mart: DataFrame,
                                transactions: DataFrame, campaign_id: str) -> DataFrame:
    """Conversion of reached customers against all other known customers.

    Only a campaign with a valid date range gives rows.  The campaign's
    bounds enter as scalar subqueries (one row at most, since staged
    campaign ids are unique), and both groups are measured in one
    aggregation, then stacked into two rows.
    """
    window = campaigns.filter(F.col("is_valid_date_range")
                              & (F.col("campaign_id") == F.lit(campaign_id)))
    start = window.select("start_date").scalar()
    end = window.select("end_date").scalar()
    reached = (for_campaign(mart, campaign_id).select("customer_id").distinct()
               .withColumn("_reached", F.lit(True)))
    day = F.col("transaction_day")
    buyers = (transactions.filter(F.col("is_valid_transaction") & F.col("is_3_installments")
                                  & F.col("customer_id").isNotNull()
                                  & (day >= start) & (day <= end))
              .select("customer_id").distinct()
              .withColumn("_converted", F.lit(True)))
    population = (customers.select("customer_id")
                  .join(reached, "customer_id", "left")
                  .join(buyers, "customer_id", "left"))
    r = F.coalesce("_reached", F.lit(False))
    c = F.coalesce("_converted", F.lit(False))
    totals = population.groupBy(start.isNotNull().alias("_valid")).agg(
        F.count(F.when(r, 1)).alias("r_customers"),
        F.count(F.when(r & c, 1)).alias("r_converted"),
        F.count(F.when(~r, 1)).alias("n_customers"),
        F.count(F.when(~r & c, 1)).alias("n_converted")).filter(F.col("_valid"))
    stacked = totals.selectExpr(
        "stack(2, 'reached', r_customers, r_converted, "
        "'not_reached', n_customers, n_converted) AS (audience, customers, converted)")
    return stacked.select("audience", F.col("customers").cast("long"),
                          F.col("converted").cast("long"),
                          rate_pct("converted", "customers").alias("conversion_rate_pct"))


def time_to_first_purchase(mart: DataFrame, transactions: DataFrame) -> DataFrame:
    """Hours from the first message to the first attributed purchase, per converter."""
    converted = mart.filter(F.col("is_converted"))
    audience = converted.select("campaign_id", "customer_id", "start_date", "end_date")
    first = (attributed_transactions(audience, transactions)
             .groupBy("campaign_id", "customer_id")
             .agg(F.min("transaction_date").alias("first_purchase_at")))
    joined = converted.select("campaign_id", "customer_id", "first_sent_at").join(
        first, ["campaign_id", "customer_id"], "inner")
    return joined.select("campaign_id", "customer_id", "first_sent_at", "first_purchase_at",
                         hours_between("first_sent_at", "first_purchase_at")
                         .alias("hours_from_first_send"))


# Quarantine reasons, in the order they are listed.
QUARANTINE_REASONS = (
    ("invalid_amount", "is_invalid_amount"),
    ("invalid_date", "is_invalid_date"),
    ("status", "transaction_status <> 'approved'"),
    ("type", "transaction_type <> 'purchase'"),
)


def quarantine_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Invalid staged transactions, each tagged with every reason that applies."""
    reasons = F.concat_ws(",", *[F.when(F.expr(cond), F.lit(tag)) for tag, cond in QUARANTINE_REASONS])
    return (transactions.filter(~F.col("is_valid_transaction"))
                        .select("transaction_id", "transaction_status", "transaction_type",
                                "amount", "transaction_date", reasons.alias("reasons")))


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """The valid staged transactions: the complement of the quarantine."""
    return _valid(transactions)


PERIODS = ("pre", "during", "post")


def campaign_period_activity(audience: DataFrame, transactions: DataFrame,
                             days: int = 21) -> DataFrame:
    """Valid spending of each reached customer before, during and after each campaign.

    One range join over [start - days, end + days] labels each purchase with
    its period; every pair then gets all three periods, zeros included.
    """
    pairs = audience.select("campaign_id", F.col("customer_id").alias("_aud_customer"),
                            "start_date", "end_date")
    valid = _valid(transactions).select("customer_id", "transaction_day", "amount",
                                        "is_3_installments")
    day = F.col("transaction_day")
    joined = pairs.join(valid, (pairs["_aud_customer"] == valid["customer_id"])
                        & (day >= F.date_sub("start_date", days))
                        & (day <= F.date_add("end_date", days)))
    period = (F.when(day < F.col("start_date"), F.lit("pre"))
               .when(day > F.col("end_date"), F.lit("post"))
               .otherwise(F.lit("during")))
    three = F.col("is_3_installments") == F.lit(True)
    measured = (joined.withColumn("period", period)
                .groupBy("campaign_id", F.col("_aud_customer").alias("customer_id"), "period")
                .agg(F.count(F.lit(1)).alias("num_txn"),
                     _exact_sum("amount").alias("amount"),
                     F.count(F.when(three, 1)).alias("num_3_installments"),
                     _exact_sum(F.when(three, F.col("amount")).otherwise(_zero()))
                     .alias("amount_3_installments")))
    grid = audience.select("campaign_id", "customer_id",
                           F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"))
    full = grid.join(measured, ["campaign_id", "customer_id", "period"], "left")
    return full.select(
        "campaign_id", "customer_id", "period",
        F.coalesce("num_txn", F.lit(0)).cast("long").alias("num_txn"),
        F.coalesce("amount", _zero()).alias("amount"),
        F.coalesce("num_3_installments", F.lit(0)).cast("long").alias("num_3_installments"),
        F.coalesce("amount_3_installments", _zero()).alias("amount_3_installments"))


# Reference SQL (DuckDB) stating what each analysis returns, with default
# parameters, written independently of the Spark code; the tests compare them.
CUSTOMER_ACTIVITY_SUMMARY_SQL = """
SELECT d.customer_id, d.num_cards,
       count(t.transaction_id) AS num_valid_txn,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38, 2)) AS valid_amount,
       min(t.transaction_date) AS first_valid_at, max(t.transaction_date) AS last_valid_at,
       count(DISTINCT t.merchant_id) AS distinct_merchants,
       coalesce(any_value(r.n), 0) AS campaigns_reached
FROM dim_customer d
LEFT JOIN fact_transaction t ON t.customer_id = d.customer_id AND t.is_valid_transaction
LEFT JOIN (SELECT customer_id, count(DISTINCT campaign_id) AS n
           FROM mart_campaign_conversion GROUP BY customer_id) r ON r.customer_id = d.customer_id
GROUP BY d.customer_id, d.num_cards
"""

MONTHLY_SPEND_BY_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', t.transaction_day) AS DATE) AS month, m.merchant_category,
       count(*) AS num_txn, CAST(sum(t.amount) AS DECIMAL(38, 2)) AS amount,
       count(DISTINCT t.customer_id) AS customers
FROM fact_transaction t LEFT JOIN dim_merchant m ON m.merchant_id = t.merchant_id
WHERE t.is_valid_transaction
GROUP BY 1, 2
"""

INSTALLMENT_MIX_BY_MONTH_SQL = """
SELECT month, installments, num_txn, amount,
       round(100.0 * num_txn / sum(num_txn) OVER (PARTITION BY month), 2) AS share_pct
FROM (
  SELECT CAST(date_trunc('month', CAST(transaction_date AS DATE)) AS DATE) AS month, installments,
         count(*) AS num_txn, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount
  FROM stg_transactions WHERE is_valid_transaction GROUP BY 1, 2
)
"""

CAMPAIGN_DAILY_FUNNEL_SQL = """
SELECT campaign_id, event_day,
       count(DISTINCT CASE WHEN event_type = 'sent' THEN customer_id END) AS sent,
       count(DISTINCT CASE WHEN event_type = 'opened' THEN customer_id END) AS opened,
       count(DISTINCT CASE WHEN event_type = 'clicked' THEN customer_id END) AS clicked
FROM fact_campaign_event
WHERE campaign_exists AND customer_exists AND event_day IS NOT NULL
GROUP BY campaign_id, event_day
"""

CAMPAIGN_DAILY_ATTRIBUTION_SQL = """
SELECT a.campaign_id, t.transaction_day, count(*) AS num_txn,
       CAST(sum(t.amount) AS DECIMAL(38, 2)) AS amount, count(DISTINCT t.customer_id) AS customers
FROM campaign_audience a
JOIN fact_transaction t
  ON t.customer_id = a.customer_id AND t.is_valid_transaction AND t.is_3_installments
 AND t.transaction_day BETWEEN a.start_date AND a.end_date
GROUP BY a.campaign_id, t.transaction_day
"""

CAMPAIGN_OVERLAP_ATTRIBUTION_SQL = """
SELECT t.transaction_id, count(DISTINCT a.campaign_id) AS num_campaigns,
       list_sort(list_distinct(list(a.campaign_id))) AS campaigns, any_value(t.amount) AS amount
FROM campaign_audience a
JOIN fact_transaction t
  ON t.customer_id = a.customer_id AND t.is_valid_transaction AND t.is_3_installments
 AND t.transaction_day BETWEEN a.start_date AND a.end_date
GROUP BY t.transaction_id
HAVING count(DISTINCT a.campaign_id) >= 2
"""

CAMPAIGN_REACH_OVERLAP_SQL = """
WITH n AS (SELECT campaign_id, count(*) AS reached FROM campaign_audience GROUP BY campaign_id)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_customers,
       count(*) / (any_value(na.reached) + any_value(nb.reached) - count(*)) AS jaccard
FROM campaign_audience a
JOIN campaign_audience b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
JOIN n na ON na.campaign_id = a.campaign_id
JOIN n nb ON nb.campaign_id = b.campaign_id
GROUP BY a.campaign_id, b.campaign_id
"""

CATEGORY_LIFT_DURING_CAMPAIGN_SQL = """
WITH spend AS (
  SELECT m.merchant_category,
         CAST(coalesce(sum(CASE WHEN t.transaction_day < a.start_date THEN t.amount END), 0)
              AS DECIMAL(38, 2)) AS pre_amount,
         CAST(coalesce(sum(CASE WHEN t.transaction_day >= a.start_date THEN t.amount END), 0)
              AS DECIMAL(38, 2)) AS during_amount,
         any_value(a.end_date - a.start_date + 1) AS during_days
  FROM campaign_audience a
  JOIN fact_transaction t ON t.customer_id = a.customer_id AND t.is_valid_transaction
   AND t.transaction_day BETWEEN a.start_date - 21 AND a.end_date
  LEFT JOIN dim_merchant m ON m.merchant_id = t.merchant_id
  WHERE a.campaign_id = '{campaign}'
  GROUP BY m.merchant_category
)
SELECT merchant_category, pre_amount, during_amount,
       CAST(pre_amount AS DOUBLE) / 21 AS pre_daily,
       CAST(during_amount AS DOUBLE) / during_days AS during_daily,
       CASE WHEN pre_amount <> 0
            THEN (CAST(during_amount AS DOUBLE) / during_days) / (CAST(pre_amount AS DOUBLE) / 21)
       END AS lift
FROM spend
"""

TOP_CUSTOMERS_BY_ATTRIBUTED_AMOUNT_SQL = """
SELECT campaign_id,
       CAST(row_number() OVER (PARTITION BY campaign_id
                               ORDER BY amount_3cuota_clp DESC, customer_id) AS INTEGER)
         AS rank_in_campaign,
       customer_id, amount_3cuota_clp, num_valid_3cuota_txn
FROM mart_campaign_conversion WHERE is_converted
QUALIFY rank_in_campaign <= 10
"""

REFUND_RATE_BY_MERCHANT_SQL = """
SELECT merchant_id,
       count(*) FILTER (WHERE transaction_type = 'purchase') AS purchases,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'purchase'), 0)
            AS DECIMAL(38, 2)) AS purchase_amount,
       count(*) FILTER (WHERE transaction_type = 'refund') AS refunds,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0)
            AS DECIMAL(38, 2)) AS refund_amount,
       round(100.0 * CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS DOUBLE)
             / nullif(CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'purchase'), 0)
                           AS DOUBLE), 0), 2) AS refund_rate_pct
FROM fact_transaction
WHERE merchant_exists AND transaction_status = 'approved' AND NOT is_invalid_amount
  AND NOT is_invalid_date AND transaction_type IN ('purchase', 'refund')
GROUP BY merchant_id
"""

CARD_PORTFOLIO_BY_REGION_SQL = """
SELECT d.region, c.card_type, c.status, count(*) AS cards
FROM stg_cards c LEFT JOIN dim_customer d ON d.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""

RETARGET_UNCONVERTED_AUDIENCE_SQL = """
WITH last_reaction AS (
  SELECT customer_id, channel FROM fact_campaign_event
  WHERE campaign_id = '{campaign}' AND event_type IN ('opened', 'clicked') AND event_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY event_date DESC, channel ASC NULLS LAST) = 1
)
SELECT m.customer_id, d.risk_segment, m.first_sent_at, l.channel AS last_channel
FROM mart_campaign_conversion m
LEFT JOIN last_reaction l ON l.customer_id = m.customer_id
LEFT JOIN dim_customer d ON d.customer_id = m.customer_id
WHERE m.campaign_id = '{campaign}' AND m.has_interacted AND NOT m.is_converted
"""

ORGANIC_CONVERSION_BASELINE_SQL = """
WITH c AS (SELECT * FROM stg_campaigns WHERE campaign_id = '{campaign}' AND is_valid_date_range),
reached AS (SELECT DISTINCT customer_id FROM mart_campaign_conversion WHERE campaign_id = '{campaign}'),
buyers AS (
  SELECT DISTINCT t.customer_id FROM fact_transaction t, c
  WHERE t.is_valid_transaction AND t.is_3_installments
    AND t.transaction_day BETWEEN c.start_date AND c.end_date
),
labelled AS (
  SELECT CASE WHEN r.customer_id IS NOT NULL THEN 'reached' ELSE 'not_reached' END AS audience,
         b.customer_id IS NOT NULL AS converted
  FROM dim_customer d
  LEFT JOIN reached r ON r.customer_id = d.customer_id
  LEFT JOIN buyers b ON b.customer_id = d.customer_id
),
groups AS (SELECT 'reached' AS audience UNION ALL SELECT 'not_reached')
SELECT g.audience, count(l.audience) AS customers,
       count(*) FILTER (WHERE l.converted) AS converted,
       round(100.0 * count(*) FILTER (WHERE l.converted) / nullif(count(l.audience), 0), 2)
         AS conversion_rate_pct
FROM groups g CROSS JOIN c LEFT JOIN labelled l ON l.audience = g.audience
GROUP BY g.audience
"""

TIME_TO_FIRST_PURCHASE_SQL = """
SELECT m.campaign_id, m.customer_id, m.first_sent_at, min(t.transaction_date) AS first_purchase_at,
       (epoch_us(min(t.transaction_date)) - epoch_us(m.first_sent_at)) / 3600000000.0
         AS hours_from_first_send
FROM mart_campaign_conversion m
JOIN fact_transaction t
  ON t.customer_id = m.customer_id AND t.is_valid_transaction AND t.is_3_installments
 AND t.transaction_day BETWEEN m.start_date AND m.end_date
WHERE m.is_converted
GROUP BY m.campaign_id, m.customer_id, m.first_sent_at
"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = """
SELECT transaction_id, transaction_status, transaction_type, amount, transaction_date,
       concat_ws(',',
         CASE WHEN is_invalid_amount THEN 'invalid_amount' END,
         CASE WHEN is_invalid_date THEN 'invalid_date' END,
         CASE WHEN transaction_status <> 'approved' THEN 'status' END,
         CASE WHEN transaction_type <> 'purchase' THEN 'type' END) AS reasons
FROM stg_transactions WHERE NOT is_valid_transaction
"""

CAMPAIGN_PERIOD_ACTIVITY_SQL = """
WITH periods AS (
  SELECT a.campaign_id, a.customer_id, p.period,
         CASE p.period WHEN 'pre' THEN a.start_date - 21 WHEN 'during' THEN a.start_date
                       ELSE a.end_date + 1 END AS lo,
         CASE p.period WHEN 'pre' THEN a.start_date - 1 WHEN 'during' THEN a.end_date
                       ELSE a.end_date + 21 END AS hi
  FROM campaign_audience a
  CROSS JOIN (VALUES ('pre'), ('during'), ('post')) p(period)
)
SELECT p.campaign_id, p.customer_id, p.period, count(t.transaction_id) AS num_txn,
       CAST(coalesce(sum(t.amount), 0) AS DECIMAL(38, 2)) AS amount,
       count(t.transaction_id) FILTER (WHERE t.is_3_installments) AS num_3_installments,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.is_3_installments), 0) AS DECIMAL(38, 2))
         AS amount_3_installments
FROM periods p
LEFT JOIN fact_transaction t ON t.customer_id = p.customer_id AND t.is_valid_transaction
 AND t.transaction_day BETWEEN p.lo AND p.hi
GROUP BY 1, 2, 3
"""
