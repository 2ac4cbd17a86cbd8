"""How late and resent loads change a month's revenue after it was first published.

Each sale (business key) is followed through its versions instead of cleaning the fact again for every
month: it appears with its first valid load, and changes when a later load brings a smaller currency.
Each version adds its amount in the month it was loaded and takes back that of the version before, and
running sums over these changes give what was known at the end of every month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.cleaning import normalized_currency
from salescope.functions.numeric import ratio
from salescope.operators import prepare
from salescope.schemas import BUSINESS_KEY, BUSINESS_KEY_SORT, MONEY_SUM


def _month(column: str):
    # Load times have no time zone, and neither has their month.
    return F.trunc(F.col(column).cast("date"), "month")


def sale_changes(raw: DataFrame) -> DataFrame:
    """The versions of every valid sale as signed rows: the business key, `currency`, `loaded` (month)
    and `sign`, 1 for a version that begins and -1 for the one it replaces."""
    loads = (raw.select(*BUSINESS_KEY, normalized_currency(F.col("currency")).alias("currency"), _month("loaded_at").alias("loaded"))
             .where(prepare.passes_all_rules(F.col("currency"))))
    # Distinct pairs of month and currency: repeats of a sale collapse before the shuffle.
    seen = loads.groupBy(*BUSINESS_KEY_SORT).agg(F.sort_array(F.collect_set(F.struct("loaded", "currency"))).alias("seen"))
    smaller = F.filter("seen", lambda load, i: (i == 0) | F.coalesce(
        load["currency"] < F.array_min(F.transform(F.slice("seen", F.lit(1), F.greatest(i, F.lit(1))), lambda s: s["currency"])), F.lit(False)))
    versions = seen.select(*BUSINESS_KEY, smaller.alias("versions"))
    begun = F.transform("versions", lambda v: F.struct(v["loaded"].alias("loaded"), v["currency"].alias("currency"), F.lit(1).alias("sign")))
    replaced = F.transform(F.slice("versions", F.lit(2), F.size("versions")), lambda v, i: F.struct(
        v["loaded"].alias("loaded"), F.get("versions", i)["currency"].alias("currency"), F.lit(-1).alias("sign")))
    return versions.select(*BUSINESS_KEY, F.inline(F.concat(begun, replaced)))


def revenue_revisions(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Per order month and month-end since: transactions and rupee revenue known by then, and the share
    of the revenue known at the last month-end of the table.

    Each row equals the clean fact of the rows loaded by then. Rows loaded before their order month
    count from that month on.
    """
    changes = prepare.with_rupee_amount(sale_changes(raw), rates)
    # From here on there is one row per pair of months.
    sums = changes.groupBy(_month("order_date").alias("order_month"), F.greatest("loaded", _month("order_date")).alias("as_of_month")).agg(
        F.sum("sign").alias("n"), F.sum(F.col("sign") * F.coalesce("sales_amount_inr", F.lit(0))).alias("inr"))
    last = raw.agg(F.max(_month("loaded_at")).alias("last"))
    grid = (sums.select("order_month").distinct().crossJoin(F.broadcast(last)).where("order_month <= last")
            .select("order_month", F.explode(F.sequence("order_month", "last", F.expr("interval 1 month"))).alias("as_of_month")))
    so_far = Window.partitionBy("order_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("order_month")
    known = grid.join(sums, ["order_month", "as_of_month"], "left").select(
        "order_month", "as_of_month",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("transaction_count"),
        F.coalesce(F.sum("inr").over(so_far), F.lit(0)).cast(MONEY_SUM).alias("revenue_inr"),
        F.sum("inr").over(whole).alias("final"))
    return known.select("order_month", "as_of_month", "transaction_count", "revenue_inr",
                        ratio(F.col("revenue_inr"), F.col("final")).alias("share_of_final"))
