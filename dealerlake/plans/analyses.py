"""Analyses of the shop's data beyond the six reports.

Data-quality views of the landed raw rows (who shares a phone, which labels
are variants of one another, which brands and colours the shop does not
list) and business views of the loaded sales (model catalogue, top models,
customer summaries, colour popularity, discounts).

Groups that can be large (the fleet buyer's rows, a popular model) are
always combined map-side first: lists are gathered from distinct values
with their counts, never from raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions.labels import parse_labels
from dealerlake.functions.money import exact_mean, list_price, percentage, round2
from dealerlake.functions.phones import calling_code, phone_digits
from dealerlake.functions.text import fold_label, fold_name
from dealerlake.operators import dimensions, ingest
from dealerlake.operators.keys import join_lookup, materialize
from dealerlake.plans import jobs, reports
from dealerlake.sources import readers, schemas
from dealerlake.sources.store import RAW_NS

# ---------------------------------------------------------------- helpers


def _with_listed_brand(raw: DataFrame, lists: dict[str, DataFrame]) -> DataFrame:
    """Parsed landed rows with the listed country of their brand (NULL when
    the brand is not listed)."""
    brands = dimensions.listed_brands(lists["brands"], lists["countries"])
    return join_lookup(parse_labels(raw), brands.withColumnRenamed("country", "listed_country"), "brand", "left",
                       bounded=True)


# ---------------------------------------------------------------- landed raw rows


def origin_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Rows of listed brands whose recorded origin is missing or differs
    from the brand's listed country, counted per combination."""
    rows = _with_listed_brand(jobs.landed_raw(spark, source), readers.read_lists(spark, source))
    differs = F.col("listed_country").isNotNull() & ~F.col("brand_origin").eqNullSafe(F.col("listed_country"))
    return (rows.filter(differs)
            .groupBy("brand", F.col("brand_origin").alias("recorded_origin"), "listed_country")
            .agg(F.count(F.lit(1)).alias("rows")))


def monthly_price_all_years(spark: SparkSession, source: str) -> DataFrame:
    """Rows and mean paid price for every year and month, in one job."""
    raw = jobs.landed_raw(spark, source)
    return (raw.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), exact_mean(F.sum("price"), F.count("price")).alias("price_avg"))
            .orderBy("year", "month"))


def late_arrivals_report(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Per month of arrival: all rows, rows arriving more than ``days`` after
    the sale, rows arriving before it, and the largest lag."""
    feed = readers.read_feed(spark, source)
    lag = F.datediff(F.to_date("received_at"), F.col("date"))
    return (feed.groupBy(F.trunc(F.to_date("received_at"), "month").alias("received_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(lag > days).alias("late_rows"),
                 F.count_if(lag < 0).alias("early_rows"), F.max(lag).alias("max_lag")))


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """Distinct labels that fold to one form (case, white space, commas)."""
    return label_variants_of(jobs.landed_raw(spark, source))


def label_variants_of(raw: DataFrame) -> DataFrame:
    """Groups of distinct labels of ``raw`` sharing one folded form. The
    fold runs once per distinct label, after a map-side combine."""
    labels = raw.groupBy("auto").agg(F.count(F.lit(1)).alias("n"))
    folded = labels.withColumn("folded", fold_label("auto"))
    return (folded.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                 F.sort_array(F.collect_list("auto")).alias("variant_list"))
            .filter(F.col("variants") >= 2))


def customer_cars_by_phone(spark: SparkSession, source: str) -> DataFrame:
    """Labels bought per phone, so namesakes stay apart; the name is the one
    on the phone's lowest raw id."""
    raw = jobs.landed_raw(spark, source)
    per_label = raw.groupBy("phone", "auto").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"),
                                                 F.min_by("person_name", "id").alias("name"))
    per_phone = per_label.groupBy("phone").agg(
        F.min_by("name", "first_id").alias("person_name"), F.sum("n").alias("sale_count"),
        F.sort_array(F.collect_list(F.struct(F.col("auto").alias("item"), "n"))).alias("_items"))
    return per_phone.select("phone", "person_name", "sale_count", reports.joined_items(F.col("_items")).alias("cars")).orderBy("phone")


def namesake_names(spark: SparkSession, source: str) -> DataFrame:
    """Names used with two or more phones."""
    pairs = jobs.landed_raw(spark, source).groupBy("person_name", "phone").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("person_name")
            .agg(F.count(F.lit(1)).alias("phones"), F.sum("n").alias("rows"),
                 F.sort_array(F.collect_list("phone")).alias("phone_list"))
            .filter(F.col("phones") >= 2))


def shared_phones(spark: SparkSession, source: str) -> DataFrame:
    """Phones used with two or more names, and the name the load keeps."""
    pairs = jobs.landed_raw(spark, source).groupBy("phone", "person_name").agg(F.min("id").alias("first_id"))
    return (pairs.groupBy("phone")
            .agg(F.count(F.lit(1)).alias("names"), F.min_by("person_name", "first_id").alias("kept_name"),
                 F.sort_array(F.collect_list("person_name")).alias("name_list"))
            .filter(F.col("names") >= 2))


def conflicting_consumption_models(spark: SparkSession, source: str) -> DataFrame:
    """(brand, model) pairs of listed brands whose rows disagree on
    consumption, with the value the model load keeps."""
    rows = _with_listed_brand(jobs.landed_raw(spark, source), readers.read_lists(spark, source))
    values = (rows.filter(F.col("listed_country").isNotNull())
              .groupBy("brand", "model_name", "gasoline_consumption")
              .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")))
    return (values.groupBy("brand", "model_name")
            .agg(F.count(F.lit(1)).alias("distinct_values"),
                 F.min_by("gasoline_consumption", "first_id").alias("kept"),
                 F.coalesce(F.sum(F.when(F.col("gasoline_consumption").isNull(), F.col("n"))), F.lit(0))
                 .alias("null_rows"),
                 F.min("gasoline_consumption").alias("min_value"), F.max("gasoline_consumption").alias("max_value"))
            .filter(F.col("distinct_values") >= 2))


def unknown_brand_labels(spark: SparkSession, source: str) -> DataFrame:
    """Parsed brands the shop does not list, with the rows each loses."""
    rows = _with_listed_brand(jobs.landed_raw(spark, source), readers.read_lists(spark, source))
    return (rows.filter(F.col("listed_country").isNull())
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("auto").alias("labels"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def unknown_colors(spark: SparkSession, source: str) -> DataFrame:
    """Parsed colours on rows of listed brands that the colour list lacks."""
    lists = readers.read_lists(spark, source)
    rows = _with_listed_brand(jobs.landed_raw(spark, source), lists).filter(F.col("listed_country").isNotNull())
    unknown = join_lookup(rows, dimensions.listed_colors(lists["colors"]), "color", "left_anti", bounded=True)
    return unknown.groupBy("color").agg(F.count(F.lit(1)).alias("rows"), F.min("auto").alias("example_label"))


def phone_digit_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Distinct phones that carry the same digits."""
    phones = jobs.landed_raw(spark, source).groupBy("phone").agg(F.count(F.lit(1)).alias("n"))
    return (phones.withColumn("digits", phone_digits(F.col("phone"))).filter(F.col("digits") != "")
            .groupBy("digits")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                 F.sort_array(F.collect_list("phone")).alias("phone_list"))
            .filter(F.col("variants") >= 2))


def legacy_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Legacy rows whose id the feed already landed, with the columns in
    which the two records differ (NULL equal to NULL)."""
    landed = jobs.landed_raw(spark, source)
    legacy = readers.read_legacy(spark, source)
    shared = ["auto", "gasoline_consumption", "price", "date", "person_name", "phone"]
    joined = legacy.alias("l").join(landed.alias("f"), "id")
    differing = F.filter(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}")), F.lit(c)) for c in shared]),
                         lambda c: c.isNotNull())
    return joined.select("id", differing.alias("differing_columns"))


def stored_name_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Stored customers whose phone arrives with other names."""
    stored = readers.read_stored_customers(spark, source)
    names = jobs.landed_raw(spark, source).groupBy("phone", "person_name").agg(F.count(F.lit(1)).alias("n"))
    other = (names.join(stored.select("customer_id", "phone", F.col("person_name").alias("stored_name")), "phone")
             .filter(F.col("person_name") != F.col("stored_name")))
    return (other.groupBy("customer_id", "phone", "stored_name")
            .agg(F.sort_array(F.collect_list("person_name")).alias("raw_names"), F.sum("n").alias("rows")))


def inactive_stored_customers(spark: SparkSession, source: str) -> DataFrame:
    """Stored customers whose phone is on no landed row."""
    stored = readers.read_stored_customers(spark, source)
    phones = jobs.landed_raw(spark, source).select("phone").distinct()
    return stored.join(phones, "phone", "left_anti").select("customer_id", "person_name", "phone", "created_at")


# ---------------------------------------------------------------- loaded sales


def electric_share_by_brand(spark: SparkSession, source: str) -> DataFrame:
    """Per brand: stored and electric models, loaded and electric sales."""
    shop = jobs.shop_tables(spark, source)
    models = shop["car_models"].select("model_id", "brand_id", F.col("gasoline_consumption").isNull().alias("ev"))
    per_model = (shop["sales"].groupBy("model_id").agg(F.count(F.lit(1)).alias("n")))
    per_brand = (models.join(per_model, "model_id", "left")
                 .groupBy("brand_id")
                 .agg(F.count(F.lit(1)).alias("models"), F.count_if("ev").alias("electric_models"),
                      F.coalesce(F.sum("n"), F.lit(0)).alias("sales"),
                      F.coalesce(F.sum(F.when(F.col("ev"), F.col("n"))), F.lit(0)).alias("electric_sales")))
    brands = shop["brands"].select("brand_id", F.col("name").alias("brand"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["models", "electric_models", "sales", "electric_sales"]]
    out = brands.join(per_brand, "brand_id", "left").select("brand", *counts)
    return out.select("brand", "models", "electric_models",
                      percentage(F.col("electric_models"), F.col("models")).alias("model_pct"),
                      "sales", "electric_sales", percentage(F.col("electric_sales"), F.col("sales")).alias("sales_pct"))


def discount_by_brand(spark: SparkSession, source: str) -> DataFrame:
    """Per brand and year: sales, discounted sales, mean and largest
    discount, and the money given away against list prices."""
    sales = reports.sales_with_brand(jobs.shop_tables(spark, source))
    given = round2(list_price(F.col("price"), F.col("discount"))) - F.col("price")
    return (sales.groupBy("brand", F.year("sale_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.count_if(F.col("discount") > 0).alias("discounted_sales"),
                 exact_mean(F.sum("discount"), F.count("discount")).alias("avg_discount"),
                 F.max("discount").alias("max_discount"), F.sum(given).cast("decimal(20,2)").alias("discount_given")))


def color_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Sales, share of the year and mean price per colour and year."""
    shop = jobs.shop_tables(spark, source)
    colors = shop["colors"].select("color_id", F.col("name").alias("color"))
    per_color = (shop["sales"].groupBy("color_id", F.year("sale_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total")))
    per_year = per_color.groupBy("year").agg(F.sum("sales").alias("year_sales"))
    return (per_color.join(per_year, "year").join(colors, "color_id")
            .select("color", "year", "sales", percentage(F.col("sales"), F.col("year_sales")).alias("share_pct"),
                    exact_mean(F.col("total"), F.col("sales")).alias("avg_price")))


def model_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Every stored model with consumption, sales, revenue and sale dates."""
    shop = jobs.shop_tables(spark, source)
    per_model = shop["sales"].groupBy("model_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))
    brands = shop["brands"].select("brand_id", F.col("name").alias("brand"))
    return (shop["car_models"].join(brands, "brand_id").join(per_model, "model_id", "left")
            .select("brand", "model_name", "gasoline_consumption",
                    F.col("gasoline_consumption").isNull().alias("is_electric"),
                    F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    "first_sale", "last_sale"))


def top_models_by_revenue(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Per year, the models ranked by paid revenue, ties at the cut kept."""
    shop = jobs.shop_tables(spark, source)
    per_model = (shop["sales"].groupBy(F.year("sale_date").alias("year"), "model_id")
                 .agg(F.sum("price").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("sales")))
    # One row per (year, model) after aggregation: a year's window holds at
    # most the number of models.
    ranked = per_model.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("revenue"))))
    models = shop["car_models"].select("model_id", "brand_id", "model_name")
    brands = shop["brands"].select("brand_id", F.col("name").alias("brand"))
    return (ranked.filter(F.col("rank") <= k).join(models, "model_id").join(brands, "brand_id")
            .select("year", "brand", "model_name", "revenue", "sales", F.col("rank").cast("int")))


def _per_customer(shop: dict[str, DataFrame]) -> DataFrame:
    sales = shop["sales"]
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(20,2)").alias("total_paid"),
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
        F.count_distinct("model_id").alias("distinct_models"))


def customer_purchase_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per customer with loaded sales: counts, money, dates and models."""
    shop = jobs.shop_tables(spark, source)
    customers = shop["customers"].select("customer_id", "phone", "person_name")
    return (_per_customer(shop).join(customers, "customer_id")
            .select("phone", "person_name", "sales", "total_paid",
                    exact_mean(F.col("total_paid"), F.col("sales")).alias("avg_paid"),
                    "first_sale", "last_sale", "distinct_models"))


def repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Customers with two or more loaded sales and the span of their buying."""
    shop = jobs.shop_tables(spark, source)
    per = shop["sales"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"),
                                                   F.min("sale_date").alias("first_sale"),
                                                   F.max("sale_date").alias("last_sale"))
    customers = shop["customers"].select("customer_id", "phone", "person_name")
    return (per.filter(F.col("sales") >= 2).join(customers, "customer_id")
            .select("phone", "person_name", "sales", "first_sale", "last_sale",
                    F.datediff("last_sale", "first_sale").alias("span_days")))


def phone_prefix_buyer_counts(spark: SparkSession, source: str) -> DataFrame:
    """Sale rows and customers per phone calling code (NULL is one code)."""
    raw = jobs.landed_raw(spark, source)
    customers = jobs.shop_tables(spark, source)["customers"]
    rows = raw.select(calling_code(F.col("phone")).alias("calling_code"), F.lit(1).alias("s"), F.lit(0).alias("c"))
    custs = customers.select(calling_code(F.col("phone")).alias("calling_code"), F.lit(0).alias("s"),
                             F.lit(1).alias("c"))
    return (rows.unionByName(custs).groupBy("calling_code")
            .agg(F.sum("s").cast("bigint").alias("sale_rows"), F.sum("c").cast("bigint").alias("customers")))



def quarantine_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Feed rows the landing rejects, counted per reason (for example
    'missing:price' or 'overflow:discount;missing:phone')."""
    quarantine = jobs.landed_store(spark, source).read(RAW_NS, "quarantine", schemas.QUARANTINE)
    return (quarantine.groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received")))


def sales_by_country_year(spark: SparkSession, source: str) -> DataFrame:
    """Loaded sales, paid revenue and mean paid price per brand country and
    calendar year."""
    shop = jobs.shop_tables(spark, source)
    countries = shop["countries"].select("country_id", F.col("name").alias("country"))
    per_model = (shop["sales"].groupBy("model_id", F.year("sale_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue")))
    per = (reports.with_brand(per_model, shop).groupBy("country_id", "year")
           .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    return (per.join(F.broadcast(countries), "country_id")
            .select("country", "year", "sales", "revenue", exact_mean(F.col("revenue"), F.col("sales")).alias("avg_price")))


def fold_model_name(model: Column) -> Column:
    """A parsed model name folded for comparison: lower case, runs of ASCII
    white space made one space, trailing commas and spaces removed, trimmed."""
    spaced = F.regexp_replace(F.lower(model), r"\s+", " ")
    return F.trim(F.regexp_replace(spaced, r"[ ,]+$", ""))


def model_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Parsed model names of one listed brand that fold to the same text,
    with how many distinct names, stored models and landed rows each group
    has: label noise that splits one model into several stored models."""
    rows = _with_listed_brand(jobs.landed_raw(spark, source), readers.read_lists(spark, source))
    names = (rows.filter(F.col("listed_country").isNotNull())
             .groupBy("brand", "model_name").agg(F.count(F.lit(1)).alias("n")))
    return (names.withColumn("folded", fold_model_name(F.col("model_name")))
            .groupBy("brand", "folded")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                 F.sort_array(F.collect_list("model_name")).alias("model_names"))
            .filter(F.col("variants") >= 2))


def purchase_moves(history: DataFrame) -> DataFrame:
    """Neighbouring purchases of each customer by ``sale_date``, then ``source_id``.

    ``history`` has ``customer_id``, ``sale_date``, ``source_id`` and ``brand_id``. Rows are dealt by ranges of the
    whole order, so a buyer with a tenth of all sales is spread over many tasks. Where a customer's history goes
    on in the next range, the two rows at that border, one pair per range, are joined separately.
    Returns ``customer_id``, ``from_id``, ``to_id`` (brands) and ``days`` between the purchases.
    """
    order = ["customer_id", "sale_date", "source_id"]
    purchase = F.struct(*order, "brand_id")
    dealt = history.repartitionByRange(*order).select(purchase.alias("now"), F.spark_partition_id().alias("part"))
    dealt = materialize(dealt)  # the ranges are sampled and must not be drawn twice
    within = dealt.withColumn("before", F.lag("now").over(Window.partitionBy("part").orderBy("now")))
    borders = dealt.groupBy("part").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    across = borders.select("now", F.lag("last").over(Window.orderBy("part")).alias("before"))
    moves = within.select("now", "before").unionByName(across).where("before.customer_id = now.customer_id")
    return moves.select("now.customer_id", F.col("before.brand_id").alias("from_id"), F.col("now.brand_id").alias("to_id"),
                        F.date_diff("now.sale_date", "before.sale_date").alias("days"))


def brand_switching(spark: SparkSession, source: str) -> DataFrame:
    """Which brand returning customers buy next, staying included: moves, customers and mean days between."""
    shop = jobs.shop_tables(spark, source)
    history = shop["sales"].join(shop["car_models"].select("model_id", "brand_id"), "model_id").select("customer_id", "sale_date", "source_id", "brand_id")
    per_customer = purchase_moves(history).groupBy("from_id", "to_id", "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("days").alias("days"))
    totals = per_customer.groupBy("from_id", "to_id").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("customers"), F.sum("days").cast("decimal(20,0)").alias("days"))
    named = {side: F.broadcast(shop["brands"].select(F.col("brand_id").alias(f"{side}_id"), F.col("name").alias(f"{side}_brand"))) for side in ("from", "to")}
    return totals.join(named["from"], "from_id").join(named["to"], "to_id").select(
        "from_brand", "to_brand", "moves", "customers", exact_mean(F.col("days"), F.col("moves")).alias("avg_days"))


def merge_candidates(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Stored customers with the same phone digits and the same folded name, ranked by their sales.
    Names are folded only where phones agree."""
    digits = customers.select("customer_id", "phone", "person_name", phone_digits(F.col("phone")).alias("digits")).where("digits <> ''")
    shared = digits.groupBy("digits").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digits")
    named = digits.join(shared, "digits", "left_semi").withColumn("folded_name", fold_name("person_name"))
    sold = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))
    same = Window.partitionBy("digits", "folded_name")
    counted = named.join(sold, "customer_id", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    ranked = counted.withColumns({"group_size": F.count(F.lit(1)).over(same), "group_sales": F.sum("sales").over(same), "rank": F.rank().over(same.orderBy(F.desc("sales")))})
    return ranked.where("group_size > 1").select("digits", "folded_name", "customer_id", "phone", "person_name", "sales", "group_sales", "rank")


def customer_merge_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Customers who are probably one person, for a manual merge."""
    shop = jobs.shop_tables(spark, source)
    return merge_candidates(shop["customers"], shop["sales"])


def customer_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Per year of first purchase and calendar year: how many of the customers buy, and for how much."""
    yearly = jobs.shop_tables(spark, source)["sales"].groupBy("customer_id", F.year("sale_date").alias("year")).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue"))
    first = yearly.withColumn("first_year", F.min("year").over(Window.partitionBy("customer_id")))
    active = first.groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    # Every customer is active in its first year.
    cohort = F.max(F.when(F.col("year") == F.col("first_year"), F.col("active_customers"))).over(Window.partitionBy("first_year"))
    return active.withColumn("cohort_customers", cohort).select(
        "first_year", "year", "cohort_customers", "active_customers", percentage(F.col("active_customers"), F.col("cohort_customers")).alias("active_share"), "sales", "revenue")


def monthly_price_revisions(spark: SparkSession, source: str) -> DataFrame:
    """How each sale month's mean paid price changed as further records arrived."""
    landed = ingest.land_batch(readers.read_feed(spark, source)).new_rows
    arrived = landed.groupBy(F.trunc("date", "month").alias("sale_month"), F.to_date(F.date_trunc("month", "received_at")).alias("received_month")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum("price").alias("total"))
    by_arrival = Window.partitionBy("sale_month").orderBy("received_month")
    so_far = arrived.withColumns({"rows_so_far": F.sum("new_rows").over(by_arrival), "total": F.sum("total").over(by_arrival).cast("decimal(22,2)")})
    priced = so_far.withColumn("price_avg", exact_mean(F.col("total"), F.col("rows_so_far")))
    change = (F.col("price_avg") - F.lag("price_avg").over(by_arrival)).cast("decimal(18,2)")
    return priced.select("sale_month", "received_month", "new_rows", "rows_so_far", "price_avg", change.alias("change"))
