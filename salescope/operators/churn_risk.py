"""Which customers will stop buying: a churn probability learned from earlier dates.

At any date, a customer's past year tells how recently, how often and how evenly they bought. What
followed is known for all dates that lie far enough back, so a logistic regression learns from those and
is then applied to the date in question.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.dates import as_date

HISTORY_DAYS = 365
# Earlier dates to learn from, one outcome period apart.
EARLIER_DATES = 6
FEATURES = ("recency", "frequency", "recent_frequency", "overdue", "single_day")
REGULARIZATION = 0.01


def customers_at(days: DataFrame, dates: list, outcome_days: int) -> DataFrame:
    """For each date, the customers with a sale in the year before: what they did until then (FEATURES)
    and whether they `churned`, that is bought nothing in the `outcome_days` from that date on.

    days: one row per customer_code and order_date.
    """
    at = F.explode(F.array(*[F.lit(date) for date in dates]))
    ago = F.datediff("as_of", "order_date")
    known = ago > 0

    def days_within(count: int):
        return F.count(F.when(known & (ago <= count), 1))

    seen = (days.select("customer_code", "order_date", at.alias("as_of"))
            .where(ago.between(1 - outcome_days, HISTORY_DAYS))
            .groupBy("customer_code", "as_of")
            .agg(F.min(F.when(known, ago)).alias("last"), F.max(F.when(known, ago)).alias("first"),
                 days_within(HISTORY_DAYS).alias("active"), days_within(outcome_days).alias("recent"),
                 (F.count(F.when(~known, 1)) == 0).alias("churned"))
            .where("active > 0"))
    # How long the silence is, measured by the customer's usual gap between two days with sales.
    usual_gap = F.greatest((F.col("first") - F.col("last")) / F.greatest(F.col("active") - 1, F.lit(1)), F.lit(1.0))
    return seen.select("customer_code", "as_of", "churned", F.log1p("last").alias("recency"),
                       F.log("active").alias("frequency"), F.log1p("recent").alias("recent_frequency"),
                       F.log1p(F.col("last") / usual_gap).alias("overdue"),
                       (F.col("active") == 1).cast("double").alias("single_day"))


def predict_customer_churn(clean: DataFrame, as_of, days: int = 90) -> DataFrame:
    """churn_probability of every customer with a sale in the year before `as_of`, beside whether they
    `churned`: bought nothing in the given number of days from then on.

    Only sales dated before `as_of` influence a probability. Where all earlier customers had the same
    outcome, or there were none, everybody has the share seen so far, with one customer of each
    outcome added. `clean` is read twice; pass a stored table where it is costly to compute.
    """
    as_of = as_date(as_of)
    bought = clean.select("customer_code", "order_date").distinct()
    earlier = [as_of - dt.timedelta(days=days * number) for number in range(1, EARLIER_DATES + 1)]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = bought.where(F.col("order_date") < F.lit(as_of))
    examples = vectors.transform(customers_at(past, earlier, days)).select(
        "features", F.col("churned").cast("double").alias("label")).checkpoint()
    current = vectors.transform(customers_at(bought, [as_of], days))
    total, churned = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < churned < total:
        model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
        probability = vector_to_array("probability")[1]
        current = model.transform(current)
    else:
        probability = F.lit((churned + 1) / (total + 2))
    return current.select("customer_code", probability.alias("churn_probability"), "churned")


def churn_accuracy(predicted: DataFrame, clean: DataFrame, as_of, days: int = 90) -> DataFrame:
    """One row: the mean squared error of the probabilities, and of two simple rules: everybody has the
    true share of churned customers, and whoever bought nothing in the `days` before `as_of` churns."""
    as_of = as_date(as_of)
    recent = clean.where((F.col("order_date") < F.lit(as_of)) & (
        F.col("order_date") >= F.lit(as_of - dt.timedelta(days=days)))).select("customer_code", F.lit(0.0).alias("silent")).distinct()
    outcome = F.col("churned").cast("double")
    return predicted.join(recent, "customer_code", "left").agg(
        F.count("*").alias("customers"), F.sum(F.col("churned").cast("bigint")).alias("churned_customers"),
        F.avg((F.col("churn_probability") - outcome) ** 2).alias("prediction_error"),
        F.var_pop(outcome).alias("share_error"),
        F.avg((F.coalesce("silent", F.lit(1.0)) - outcome) ** 2).alias("silence_error"))
