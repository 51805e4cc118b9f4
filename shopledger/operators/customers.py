"""Customers: double registrations, loyalty, value and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions.joins import shuffled_join, spread_join
from shopledger.functions.money import money, sum0
from shopledger.functions.periods import Moment, in_half_open, ts_lit
from shopledger.functions.sequence import bucket_bounds, bucket_with_ties, consecutive_rank, exclusive_running_sums
from shopledger.functions.text import name_key
from shopledger.session import cut_lineage


def surviving_ids(customers: DataFrame) -> DataFrame:
    """customer_id, surviving_id (the person's lowest id) and registrations (how many ids the person has).

    Customers are one person if their names agree, case and white space aside, and so do the digits of their contact
    numbers. Without a name or a digit a customer matches nobody.
    """
    known = customers.select("customer_id", name_key(F.col("customer_name")).alias("name"),
                             F.regexp_replace("contact_no", "[^0-9]", "").alias("digits"))
    people = known.where("name <> '' AND digits <> ''").groupBy("name", "digits").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return known.join(people, ["name", "digits"], "left").select(
        "customer_id", F.coalesce("first_id", "customer_id").alias("surviving_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("registrations"))


def merged_sales(survivors: DataFrame, invoices: DataFrame) -> DataFrame:
    """``survivors`` with the number and total of all invoices of the person."""
    bought = invoices.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count("*").alias("n"), sum0(F.col("grand_total")).alias("total"))
    people = survivors.join(bought, "customer_id", "left").groupBy("surviving_id").agg(
        sum0(F.col("n")).cast("bigint").alias("invoice_count"), money(sum0(F.col("total"))).alias("total_sales"))
    return survivors.join(people, "surviving_id").select(
        "customer_id", "surviving_id", "registrations", "invoice_count", "total_sales")


def with_surviving_ids(invoices: DataFrame, survivors: DataFrame) -> DataFrame:
    """The invoices, each under its customer's surviving id; unknown customers keep theirs.

    Walk-in sales, most of all, have the id 0 or none. They never move and stay out of the join.
    """
    moved = survivors.where("customer_id <> surviving_id AND customer_id <> 0").select("customer_id", "surviving_id")
    walk_in = F.coalesce("customer_id", F.lit(0)) == 0
    return invoices.where(~walk_in).join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("surviving_id", "customer_id")).select(*invoices.columns).unionByName(invoices.where(walk_in))


def _registered(invoices: DataFrame) -> DataFrame:
    """Invoices of registered customers: walk-in sales have the id 0 or none."""
    return invoices.where("customer_id <> 0")


def retention(invoices: DataFrame) -> DataFrame:
    """How many of the customers won in each month bought again in later months, and for how much.

    Undated invoices are left out. Sales are summed per customer and month first, so a busy customer is a few rows.
    """
    months = _registered(invoices).where("invoice_ts IS NOT NULL").groupBy(
        "customer_id", F.trunc(F.to_date("invoice_ts"), "month").alias("month")).agg(sum0(F.col("grand_total")).alias("sales"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), money(F.sum("sales")).alias("sales"))
    # All customers of a cohort are active in its first month.
    won = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return active.withColumn("cohort_customers", won).select(
        "cohort_month", later.cast("int").alias("months_later"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "sales")


def _grade_limits(customers: DataFrame, measure: str, grades: int, everyone: int) -> list:
    """A customer's grade is one more than the number of these ``grades`` - 1 limits below its ``measure``.

    The limit of grade k+1 is the value at which k/grades of all customers are reached, counted from the lowest.
    """
    counts = customers.groupBy(measure).agg(F.count("*").alias("n"))
    lower = exclusive_running_sums(counts, [], measure, ["n"], bucket_bounds(counts, measure))
    reached = grades * (F.col("n_before") + F.col("n"))
    return list(lower.agg(*[F.min(F.when(reached >= k * everyone, F.col(measure))) for k in range(1, grades)]).first())


def value_scores(invoices: DataFrame, start: Moment, end: Moment, grades: int = 5) -> DataFrame:
    """Each customer graded 1 to ``grades`` on last purchase, number of invoices and sales with start <= invoice_ts < end.

    A grade tells which share of all customers has a strictly lower value, so equal values get equal grades.
    """
    customers = cut_lineage(_registered(invoices).where(in_half_open(F.col("invoice_ts"), start, end)).groupBy("customer_id").agg(
        F.to_date(F.max("invoice_ts")).alias("last_purchase"), F.count("*").alias("invoice_count"),
        money(sum0(F.col("grand_total"))).alias("total_sales")))
    everyone = customers.count()
    scores = {"recency_score": "last_purchase", "frequency_score": "invoice_count", "money_score": "total_sales"}

    def grade(measure: str) -> F.Column:
        limits = _grade_limits(customers, measure, grades, everyone)
        return sum(((F.lit(limit) < F.col(measure)).cast("int") for limit in limits), F.lit(1))

    return customers.select("*", *[grade(measure).alias(score) for score, measure in scores.items()])


def recommend_products(invoices: DataFrame, lines: DataFrame, products: DataFrame, before: Moment, count: int = 10) -> DataFrame:
    """For each customer the ``count`` products that most customers bought, without those the customer has.

    Learns from invoices before ``before``. Equally popular products go by id; a customer with nearly the whole catalogue
    gets what is left.
    """
    own = _registered(invoices).where(F.col("invoice_ts") < ts_lit(before)).select("invoice_id", "customer_id")
    bought = cut_lineage(shuffled_join(lines.select("invoice_id", "product_id"), own, "invoice_id").select(
        "customer_id", "product_id").distinct())
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    ranked = products.select("product_id").join(buyers, "product_id", "left").select(
        "product_id", (-F.coalesce("n", F.lit(0))).alias("rarity"))
    bucket = bucket_with_ties(F.col("rarity"), bucket_bounds(ranked, "rarity"), F.col("product_id"),
                              bucket_bounds(products, "product_id"))
    places = cut_lineage(consecutive_rank(
        ranked.withColumn("order", F.struct("rarity", "product_id")).withColumn("bucket", bucket), "order", "place",
        bounds="bucket").select("product_id", "place"))

    # A customer's products cut the ranking into gaps. After `had` products, the free place p is the (p - had)th free one.
    mine = spread_join(bought, places, "product_id", "customer_id").select("customer_id", "place")
    stops = mine.unionByName(mine.select("customer_id", F.lit(0).cast("bigint").alias("place")).distinct())
    by_place = Window.partitionBy("customer_id").orderBy("place")
    gaps = stops.select("customer_id", (F.col("place") + 1).alias("first"), (F.row_number().over(by_place) - 1).alias("had"),
                        (F.lead("place").over(by_place) - 1).alias("last")).withColumn(
        "last", F.least("last", F.col("had") + count, places.agg(F.max("place")).scalar())).where("first <= last")
    free = gaps.select("customer_id", "had", F.explode(F.sequence("first", "last")).alias("place"))
    return spread_join(free, places, "place", "customer_id").select(
        "customer_id", (F.col("place") - F.col("had")).cast("int").alias("rank"), "product_id")
