"""Products that the same customers buy together."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import ratio


def products_bought_together(clean: DataFrame, min_support=0.005) -> DataFrame:
    """Pairs of products found together in at least `min_support` of all baskets, with the confidence
    of each direction and the lift. A basket is what one customer bought in one month.

    A pair is at most as frequent as its rarer product, so products below the support are left out
    before pairs are formed. At most (products in an average basket) / min_support products remain,
    however large the table or a basket is. Pairs are counted within each task as they are formed;
    only their counts are shuffled.
    """
    items = clean.select("customer_code", F.trunc("order_date", "month").alias("month"), "product_code").distinct().checkpoint()
    total = items.select("customer_code", "month").distinct().agg(F.count("*").alias("all_baskets"))
    enough = F.col("baskets") >= F.col("all_baskets") * F.lit(Decimal(str(min_support)))
    # The total is one row.
    frequent = (items.groupBy("product_code").agg(F.count("*").alias("baskets"))
                .join(F.broadcast(total), F.lit(True)).where(enough).checkpoint())
    # Equal baskets are counted once, with their number.
    baskets = (items.join(frequent.select("product_code"), "product_code")
               .groupBy("customer_code", "month").agg(F.array_sort(F.collect_list("product_code")).alias("products"))
               .where(F.size("products") > 1).groupBy("products").agg(F.count("*").alias("times")))
    pairs = (baskets.select("times", "products", F.posexplode("products").alias("at", "product_a"))
             .select("times", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("times").alias("baskets")))

    def side(name: str) -> DataFrame:
        return frequent.select(F.col("product_code").alias(f"product_{name}"), F.col("baskets").alias(f"with_{name}"))

    of_a, of_b = (ratio(F.col("baskets"), F.col(name)) for name in ("with_a", "with_b"))
    return (pairs.join(F.broadcast(total), F.lit(True)).where(enough)
            .join(side("a"), "product_a").join(side("b"), "product_b")
            .select("product_a", "product_b", "baskets", ratio(F.col("baskets"), F.col("all_baskets")).alias("support"),
                    of_a.alias("confidence_a_to_b"), of_b.alias("confidence_b_to_a"),
                    (of_a / ratio(F.col("with_b"), F.col("all_baskets"))).alias("lift")))
