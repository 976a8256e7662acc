"""What customers buy, by brand: jobs over the order tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.text import strip_unicode
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.sequences import frequent_sequences
from basketweave.operators.worth import valuable_itemsets
from basketweave.session import save_counted, scratch_path
from basketweave.sources.tables import read_table

#: Log2 of the registers of a buyer summary; this many give an error of about 0.8%.
SKETCH_SIZE = 14


def ordered_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_key, customer, order_date, brand``: each brand of each order once.

    Lines without a brand, and orders without a customer or date, are left out.
    """
    parts = read_table(spark, tables_dir, "part").select(F.col("p_partkey").alias("part"), strip_unicode(F.col("p_brand")).alias("brand"))
    lines = read_table(spark, tables_dir, "lineitem").select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part"))
    orders = read_table(spark, tables_dir, "orders").select(
        F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer"), F.to_date("o_orderdate").alias("order_date")
    )
    brands = lines.join(parts.where(F.col("brand") != ""), "part").select("order_key", "brand").distinct()
    return orders.dropna().distinct().join(brands, "order_key")


def brand_sequences(spark: SparkSession, tables_dir: str, min_support: float = 0.25) -> DataFrame:
    """Sequences of brands that a quarter of the customers buy one after another.

    All that a customer orders on one date counts as bought together.
    """
    return frequent_sequences(ordered_brands(spark, tables_dir), min_support, "customer", "order_date", "brand")


def order_brand_sets(brands: DataFrame) -> DataFrame:
    """One row for each order of :func:`ordered_brands`, with its sorted ``brands``."""
    return brands.groupBy("order_key", "customer", "order_date").agg(F.array_sort(F.collect_set("brand")).alias("brands"))


def brand_pairs(brands: str = "brands") -> Column:
    """All pairs of a sorted array as structs of ``brand_a`` and ``brand_b``."""
    return F.flatten(F.transform(brands, lambda a, i: F.transform(F.slice(brands, i + 2, F.size(brands)), lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b")))))


def write_daily_pair_buyers(brands: DataFrame, path: str) -> None:
    """Summarise who bought each pair of brands in one order, for each day, into the new table ``path``.

    The summaries are HyperLogLog sketches.  They can be merged over any days
    without counting a customer twice, so new days are added without reading
    old orders.
    """
    pairs = order_brand_sets(brands).select("order_date", "customer", F.explode(brand_pairs()).alias("pair")).select("order_date", "customer", "pair.*")
    daily = pairs.groupBy("order_date", "brand_a", "brand_b").agg(F.hll_sketch_agg("customer", SKETCH_SIZE).alias("buyers"))
    daily.write.parquet(path)


def pair_buyers_by_years(daily: DataFrame) -> DataFrame:
    """``from_year, to_year, brand_a, brand_b, buyers`` for every span of years in the daily summaries.

    Days are merged into years once; a span then merges its years.
    """
    yearly = daily.groupBy(F.year("order_date").alias("year"), "brand_a", "brand_b").agg(F.hll_union_agg("buyers").alias("buyers"))
    yearly, _ = save_counted(yearly, "yearly-buyers")
    # one row, with a few years
    years = yearly.agg(F.array_sort(F.collect_set("year")).alias("years"))
    spans = years.select("years", F.explode("years").alias("from_year")).select("years", "from_year", F.explode("years").alias("to_year"))
    spans = spans.select("from_year", "to_year", F.explode(F.filter("years", lambda y: y.between(F.col("from_year"), F.col("to_year")))).alias("year"))
    merged = yearly.join(F.broadcast(spans), "year").groupBy("from_year", "to_year", "brand_a", "brand_b")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def brand_pair_buyers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """How many customers bought each pair of brands together in any span of years, from daily summaries in ``path``."""
    path = path or scratch_path(spark, "daily-pair-buyers")
    write_daily_pair_buyers(ordered_brands(spark, tables_dir), path)
    return pair_buyers_by_years(spark.read.parquet(path))


def customer_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``customer, nation, region`` by name, for customers who have both."""
    customers = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").alias("customer"), F.col("c_nationkey").alias("n_nationkey"))
    nations = read_table(spark, tables_dir, "nation").select("n_nationkey", F.col("n_name").alias("nation"), F.col("n_regionkey").alias("r_regionkey"))
    regions = read_table(spark, tables_dir, "region").select("r_regionkey", F.col("r_name").alias("region"))
    return customers.join(nations, "n_nationkey").join(regions, "r_regionkey").select("customer", "nation", "region").distinct()


def brand_affinity_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support and lift of every pair of brands in one order, at each market level, by year and over all years.

    Orders, brands and pairs are counted once, by nation and year.  Each count
    then adds to the six groups that it belongs to, so no level reads the
    orders again.
    """
    orders = order_brand_sets(ordered_brands(spark, tables_dir)).join(customer_markets(spark, tables_dir), "customer")
    none = F.lit(None).cast("string")
    alone = F.transform("brands", lambda a: F.struct(a.alias("brand_a"), none.alias("brand_b")))
    whole = F.array(F.struct(none.alias("brand_a"), none.alias("brand_b")))
    held = orders.select("region", "nation", F.year("order_date").alias("order_year"), F.explode(F.concat(whole, alone, brand_pairs())).alias("held"))
    counts = held.groupBy("region", "nation", "order_year", "held").agg(F.count(F.lit(1)).alias("n"))

    market = [F.struct(F.lit(level).alias("market_level"), name.alias("market")) for level, name in (("all", F.lit("all")), ("region", F.col("region")), ("nation", F.col("nation")))]
    spread = counts.select("held", "n", "order_year", F.explode(F.array(*market)).alias("market"))
    spread = spread.select("held.*", "n", "market.*", F.explode(F.array("order_year", F.lit(0))).alias("order_year"))
    group = ["market_level", "market", "order_year"]
    totals, _ = save_counted(spread.groupBy(*group, "brand_a", "brand_b").agg(F.sum("n").alias("n")), "market-counts")

    orders_of = totals.where("brand_a is null").select(*group, F.col("n").alias("orders"))
    single = totals.where("brand_a is not null and brand_b is null")
    first = single.select(*group, "brand_a", F.col("n").alias("n_a"))
    second = single.select(*group, F.col("brand_a").alias("brand_b"), F.col("n").alias("n_b"))
    pairs = totals.where("brand_b is not null").join(orders_of, group).join(first, [*group, "brand_a"]).join(second, [*group, "brand_b"])
    lift = F.col("n").cast("double") * F.col("orders") / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select(*group, "brand_a", "brand_b", F.col("n").alias(COUNT), (F.col("n") / F.col("orders")).alias(SUPPORT), lift.alias("lift"))


def revenue_itemsets(spark: SparkSession, tables_dir: str, share: float = 0.0025) -> DataFrame:
    """Brand combinations that bring in at least ``share`` of all revenue together, however often they are ordered.

    A missing price or discount counts as zero; lines without a brand are left out.
    """
    def amount(name: str) -> Column:
        return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))

    parts = read_table(spark, tables_dir, "part").select(F.col("p_partkey").alias("part"), strip_unicode(F.col("p_brand")).alias("item"))
    revenue = amount("l_extendedprice") * (1 - amount("l_discount"))
    lines = read_table(spark, tables_dir, "lineitem").select(F.col("l_orderkey").alias("basket"), F.col("l_partkey").alias("part"), revenue.alias("worth"))
    sold = lines.join(parts.where(F.col("item") != "").distinct(), "part").select("basket", "item", "worth")
    return valuable_itemsets(sold, share).select(ITEMSET, F.col(COUNT).alias("order_count"), F.col("worth").alias("revenue"))
