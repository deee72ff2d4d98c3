"""Plain SQL statements of what the shop's jobs compute, for checking them.

Each constant is one self-contained DuckDB query over the input tables
registered as views under their own names (``car_sale_rows``,
``country_list``, ...). They state the same rules as the DataFrame jobs in
the simplest SQL, with money handled in integer cents so that no division
goes through floating point: a mean of cents is ``(2*sum + n) // (2*n)``
and a list price in cents is ``(2000*cents + k) // (2*k)`` with
``k = 1000 - 10*discount``, both rounding half away from zero for the
non-negative values the shop has.
"""

# Raw rows as the landing keeps them: valid rows only, first per id.
LANDED_ROWS_SQL = """
landed AS (
  SELECT id, auto, gasoline_consumption, CAST(price AS DECIMAL(10,2)) AS price, date, person_name, phone,
         CAST(discount AS DECIMAL(3,1)) AS discount, brand_origin, received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at NULLS FIRST, auto NULLS FIRST,
             price NULLS FIRST, date NULLS FIRST, person_name NULLS FIRST, phone NULLS FIRST,
             discount NULLS FIRST, brand_origin NULLS FIRST, gasoline_consumption NULLS FIRST) AS rn
    FROM car_sale_rows
    WHERE id IS NOT NULL AND auto IS NOT NULL AND price IS NOT NULL AND date IS NOT NULL
      AND person_name IS NOT NULL AND phone IS NOT NULL AND discount IS NOT NULL
      AND abs(price) < 100000000 AND abs(discount) < 100)
  WHERE rn = 1)"""

# Landed rows with the label split into brand, model name and colour.
PARSED_ROWS_SQL = LANDED_ROWS_SQL + """,
parsed AS (
  SELECT *, split_part(auto, ' ', 1) AS brand,
         CASE WHEN auto = '' THEN NULL
              ELSE array_to_string(string_split(auto, ' ')[2:len(string_split(auto, ' ')) - 1], ' ') END
           AS model_name,
         trim(split_part(auto, ',', 2), ' ') AS color
  FROM landed)"""

# The normalised layer without generated keys: listed brands with their
# country, listed colours, one customer per phone, one model per pair, and
# the rows that load as sales.
NORMALISED_ROWS_SQL = PARSED_ROWS_SQL + """,
shop_brands AS (
  SELECT name, country_name FROM (
    SELECT b.name, b.country_name, row_number() OVER (PARTITION BY b.name ORDER BY b.list_pos) AS rn
    FROM brand_list b WHERE b.country_name IN (SELECT name FROM country_list))
  WHERE rn = 1),
shop_colors AS (SELECT DISTINCT name FROM color_list),
shop_customers AS (
  SELECT phone, person_name FROM (
    SELECT phone, person_name, row_number() OVER (PARTITION BY phone ORDER BY id) AS rn FROM landed)
  WHERE rn = 1),
shop_models AS (
  SELECT brand, model_name, gasoline_consumption FROM (
    SELECT p.brand, p.model_name, p.gasoline_consumption,
           row_number() OVER (PARTITION BY p.brand, p.model_name ORDER BY p.id) AS rn
    FROM parsed p WHERE p.brand IN (SELECT name FROM shop_brands))
  WHERE rn = 1),
shop_sales AS (
  SELECT p.*, b.country_name
  FROM parsed p JOIN shop_brands b ON b.name = p.brand JOIN shop_colors c ON c.name = p.color)"""


def _mean(cents: str) -> str:
    return f"CAST((2 * sum({cents}) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(18,2))"


_CENTS = "CAST(price * 100 AS HUGEINT)"
_LIST_CENTS = ("(2000 * CAST(price * 100 AS HUGEINT) + (1000 - CAST(discount * 10 AS HUGEINT)))"
               " // (2 * (1000 - CAST(discount * 10 AS HUGEINT)))")


def _pct(part: str, whole: str) -> str:
    return (f"CAST((20000 * CAST({part} AS HUGEINT) + {whole}) // (2 * nullif({whole}, 0)) * 0.01"
            " AS DECIMAL(18,2))")


ELECTRIC_SHARE_RAW_SQL = "WITH" + LANDED_ROWS_SQL + f"""
SELECT {_pct('count(*) FILTER (WHERE electric)', 'count(*)')} AS electric_cars_percentage
FROM (SELECT auto, bool_or(gasoline_consumption IS NULL) AS electric FROM landed GROUP BY auto)"""

BRAND_YEAR_PRICE_RAW_SQL = "WITH" + LANDED_ROWS_SQL + f"""
SELECT split_part(auto, ' ', 1) AS brand, CAST(year(date) AS INTEGER) AS year,
       {_mean(_CENTS)} AS avg_price_with_discount
FROM landed GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_PRICE_RAW_SQL = "WITH" + LANDED_ROWS_SQL + f"""
SELECT CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, {_mean(_CENTS)} AS price_avg
FROM landed WHERE year(date) = 2022 GROUP BY 1, 2 ORDER BY 1"""

CUSTOMER_CARS_RAW_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT person_name AS person, string_agg(auto, ', ' ORDER BY auto) AS cars
FROM landed GROUP BY 1 ORDER BY 1"""

ORIGIN_PRICE_RANGE_RAW_SQL = "WITH" + LANDED_ROWS_SQL + f"""
SELECT coalesce(brand_origin, 'Unknown') AS brand_origin,
       CAST(max({_LIST_CENTS}) * 0.01 AS DECIMAL(18,2)) AS price_max,
       CAST(min({_LIST_CENTS}) * 0.01 AS DECIMAL(18,2)) AS price_min
FROM landed WHERE discount < 100 GROUP BY landed.brand_origin ORDER BY 1"""

PREFIX_BUYERS_RAW_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT count(*) FILTER (WHERE starts_with(phone, '+1')) AS persons_from_usa_count FROM landed"""

ELECTRIC_SHARE_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT {_pct('count(*) FILTER (WHERE gasoline_consumption IS NULL)', 'count(*)')} AS electric_cars_percentage
FROM shop_models"""

BRAND_YEAR_PRICE_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT brand, CAST(year(date) AS INTEGER) AS year, {_mean(_CENTS)} AS avg_price_with_discount
FROM shop_sales GROUP BY 1, 2 ORDER BY 1, 2"""

MONTHLY_PRICE_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year, {_mean(_CENTS)} AS price_avg
FROM shop_sales WHERE year(date) = 2022 GROUP BY 1, 2 ORDER BY 1"""

CUSTOMER_CARS_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT c.person_name AS person, string_agg(s.brand || ' ' || s.model_name, ', ' ORDER BY s.brand || ' ' || s.model_name)
         AS cars
FROM shop_sales s JOIN shop_customers c ON c.phone = s.phone GROUP BY 1 ORDER BY 1"""

ORIGIN_PRICE_RANGE_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT country_name AS brand_origin,
       CAST(max({_LIST_CENTS}) * 0.01 AS DECIMAL(18,2)) AS price_max,
       CAST(min({_LIST_CENTS}) * 0.01 AS DECIMAL(18,2)) AS price_min
FROM shop_sales WHERE discount < 100 GROUP BY 1 ORDER BY 1"""

PREFIX_BUYERS_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT count(*) AS persons_from_usa_count FROM shop_customers WHERE starts_with(phone, '+1')"""

INGEST_RAW_SALES_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT * EXCLUDE (received_at) FROM landed"""

PARSE_VEHICLE_LABELS_SQL = "WITH" + PARSED_ROWS_SQL + """
SELECT id, auto, brand, model_name, color FROM parsed"""

NORMALIZE_CAR_SHOP_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT s.id AS source_id, row_number() OVER (ORDER BY s.id) AS sale_id, c.person_name, s.phone, s.brand, s.model_name, s.color, s.country_name AS country,
       m.gasoline_consumption, s.price, s.date AS sale_date, s.discount
FROM shop_sales s JOIN shop_customers c ON c.phone = s.phone
JOIN shop_models m ON m.brand = s.brand AND m.model_name = s.model_name"""

# ---------------------------------------------------------------- feed checks

_REQUIRED = ["id", "auto", "price", "date", "person_name", "phone", "discount"]

CONFORM_RAW_SCHEMA_SQL = "\nUNION ALL\n".join(
    [f"SELECT id, received_at, '{c}' AS column_name, 'missing' AS problem FROM car_sale_rows WHERE {c} IS NULL"
     for c in _REQUIRED]
    + ["SELECT id, received_at, 'price', 'overflow' FROM car_sale_rows WHERE abs(price) >= 100000000",
       "SELECT id, received_at, 'discount', 'overflow' FROM car_sale_rows WHERE abs(discount) >= 100"])

CHECK_NOT_NULL_RAW_SQL = """
SELECT id, received_at, null_columns FROM (
  SELECT id, received_at, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED) + """], lambda x: x IS NOT NULL) AS null_columns
  FROM car_sale_rows)
WHERE len(null_columns) > 0"""

CHECK_UNIQUE_RAW_IDS_SQL = """
SELECT c.id, c.copies, v.versions, c.first_received, c.last_received
FROM (SELECT id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
      FROM car_sale_rows GROUP BY id HAVING count(*) > 1) c
JOIN (SELECT id, count(*) AS versions FROM (
        SELECT DISTINCT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin
        FROM car_sale_rows) GROUP BY id) v
  ON v.id IS NOT DISTINCT FROM c.id"""

PARSE_VEHICLE_LABELS_CLEAN_SQL = "WITH" + PARSED_ROWS_SQL + """
SELECT id, auto, brand,
       CASE WHEN auto = '' THEN NULL
            WHEN strpos(split_part(auto, ',', 1), ' ') = 0 THEN ''
            ELSE trim(substr(split_part(auto, ',', 1), strpos(auto, ' ') + 1), ' ') END AS model_name,
       color
FROM parsed"""

# ---------------------------------------------------------------- dimension loads (keys dense in natural-key order)

LOAD_BRANDS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY name) AS brand_id, name, country_name AS country FROM shop_brands"""

LOAD_BRANDS_STRICT_SQL = """
SELECT list_pos, name, country_name FROM brand_list
WHERE country_name NOT IN (SELECT name FROM country_list)"""

LOAD_CUSTOMERS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY phone) AS customer_id, person_name, phone FROM shop_customers"""

LOAD_CAR_MODELS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT row_number() OVER (ORDER BY brand, model_name) AS model_id, brand, model_name, gasoline_consumption
FROM shop_models"""

LOAD_SALES_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT id AS source_id, row_number() OVER (ORDER BY id) AS sale_id, phone, brand, model_name, color, price,
       date AS sale_date, discount
FROM shop_sales"""

DROPPED_SALE_ROWS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT id, auto, brand, color,
       CASE WHEN brand NOT IN (SELECT name FROM shop_brands) THEN 'unknown_brand' ELSE 'unknown_color' END AS reason
FROM parsed
WHERE brand NOT IN (SELECT name FROM shop_brands) OR color NOT IN (SELECT name FROM shop_colors)"""

# ---------------------------------------------------------------- feed plus legacy export

LEGACY_LANDED_ROWS_SQL = LANDED_ROWS_SQL + """,
both_landed AS (
  SELECT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin FROM landed
  UNION ALL
  SELECT id, auto, gasoline_consumption, price, date, person_name, phone, CAST(0 AS DECIMAL(3,1)), NULL
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY auto, price, date, person_name, phone,
                                     gasoline_consumption NULLS FIRST) AS rn
        FROM legacy_sale_rows WHERE id NOT IN (SELECT id FROM landed))
  WHERE rn = 1)"""

INGEST_LEGACY_SALES_SQL = "WITH" + LEGACY_LANDED_ROWS_SQL + """
SELECT * FROM both_landed"""

# The normalised layer built from feed plus legacy export.
LEGACY_NORMALISED_ROWS_SQL = NORMALISED_ROWS_SQL.replace(
    "FROM landed)", "FROM both_landed)").replace(
    "row_number() OVER (PARTITION BY phone ORDER BY id) AS rn FROM landed",
    "row_number() OVER (PARTITION BY phone ORDER BY id) AS rn FROM both_landed").replace(
    LANDED_ROWS_SQL, LEGACY_LANDED_ROWS_SQL)

CHECK_SALE_RANGES_SQL = "WITH" + LEGACY_NORMALISED_ROWS_SQL + """
SELECT id AS source_id, price, discount, 'price' AS rule FROM shop_sales
WHERE NOT (price > 0 AND price < 10000000)
UNION ALL
SELECT id, price, discount, 'discount' FROM shop_sales WHERE NOT (discount >= 0 AND discount <= 100)"""

CHECK_TEXT_LENGTHS_SQL = "WITH" + LEGACY_NORMALISED_ROWS_SQL + """
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, 'person_name' AS column_name, person_name AS value,
         CAST(length(person_name) AS INTEGER) AS length FROM shop_customers WHERE length(person_name) > 100
  UNION ALL SELECT 'customers', 'phone', phone, length(phone) FROM shop_customers WHERE length(phone) > 50
  UNION ALL SELECT 'car_models', 'model_name', model_name, length(model_name) FROM shop_models
            WHERE length(model_name) > 100
  UNION ALL SELECT 'colors', 'name', name, length(name) FROM shop_colors WHERE length(name) > 30
  UNION ALL SELECT 'brands', 'name', name, length(name) FROM shop_brands WHERE length(name) > 50
  UNION ALL SELECT 'countries', 'name', name, length(name) FROM (SELECT DISTINCT name FROM country_list)
            WHERE length(name) > 50)"""

NORMALIZE_WITH_LEGACY_SQL = "WITH" + LEGACY_NORMALISED_ROWS_SQL + """
SELECT * FROM (
  SELECT 'customers' AS table_name, 'text_length' AS rule,
         count(*) FILTER (WHERE length(person_name) > 100 OR length(phone) > 50) AS violations FROM shop_customers
  UNION ALL SELECT 'car_models', 'text_length', count(*) FILTER (WHERE length(model_name) > 100) FROM shop_models
  UNION ALL SELECT 'sales', 'price_range', count(*) FILTER (WHERE NOT (price > 0 AND price < 10000000))
            FROM shop_sales
  UNION ALL SELECT 'sales', 'discount_range', count(*) FILTER (WHERE NOT (discount >= 0 AND discount <= 100))
            FROM shop_sales)
WHERE violations > 0"""

ASSIGN_CUSTOMER_KEYS_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT phone, (SELECT coalesce(max(customer_id), 0) FROM stored_customers) + row_number() OVER (ORDER BY phone)
         AS customer_id
FROM (SELECT DISTINCT phone FROM landed WHERE phone NOT IN (SELECT phone FROM stored_customers))"""

DAILY_INGEST_COUNTS_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT a.received_date, a.received, a.invalid, a.received - a.invalid - coalesce(l.landed, 0) AS repeats,
       coalesce(l.landed, 0) AS landed
FROM (SELECT CAST(received_at AS DATE) AS received_date, count(*) AS received,
             count(*) FILTER (WHERE id IS NULL OR auto IS NULL OR price IS NULL OR date IS NULL
                              OR person_name IS NULL OR phone IS NULL OR discount IS NULL
                              OR abs(price) >= 100000000 OR abs(discount) >= 100) AS invalid
      FROM car_sale_rows GROUP BY 1) a
LEFT JOIN (SELECT CAST(received_at AS DATE) AS received_date, count(*) AS landed FROM landed GROUP BY 1) l
  ON l.received_date IS NOT DISTINCT FROM a.received_date"""

LOAD_RECONCILIATION_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
counts AS (
  SELECT (SELECT count(*) FROM car_sale_rows) AS received,
         (SELECT count(*) FROM car_sale_rows
          WHERE id IS NULL OR auto IS NULL OR price IS NULL OR date IS NULL OR person_name IS NULL
             OR phone IS NULL OR discount IS NULL OR abs(price) >= 100000000 OR abs(discount) >= 100) AS invalid,
         (SELECT count(*) FROM landed) AS landed,
         (SELECT count(*) FROM shop_sales) AS loaded,
         (SELECT count(*) FROM parsed WHERE brand NOT IN (SELECT name FROM shop_brands)) AS unknown_brand,
         (SELECT count(*) FROM parsed WHERE brand IN (SELECT name FROM shop_brands)
                                        AND color NOT IN (SELECT name FROM shop_colors)) AS unknown_color)
SELECT 'received' AS stage, received AS row_count FROM counts
UNION ALL SELECT 'invalid', invalid FROM counts
UNION ALL SELECT 'repeat_skipped', received - invalid - landed FROM counts
UNION ALL SELECT 'landed', landed FROM counts
UNION ALL SELECT 'loaded', loaded FROM counts
UNION ALL SELECT 'dropped_unknown_brand', unknown_brand FROM counts
UNION ALL SELECT 'dropped_unknown_color', unknown_color FROM counts"""

REPORT_DRIFT_RAW_VS_NORM_SQL = "WITH" + NORMALISED_ROWS_SQL + f""",
flat AS (SELECT split_part(auto, ' ', 1) AS brand, CAST(year(date) AS INTEGER) AS year,
                {_mean(_CENTS)} AS raw_avg, count(*) AS raw_rows FROM landed GROUP BY 1, 2),
norm AS (SELECT brand, CAST(year(date) AS INTEGER) AS year, {_mean(_CENTS)} AS norm_avg, count(*) AS norm_rows
         FROM shop_sales GROUP BY 1, 2)
SELECT coalesce(f.brand, n.brand) AS brand, coalesce(f.year, n.year) AS year, f.raw_avg, n.norm_avg,
       coalesce(f.raw_rows, 0) AS raw_rows, coalesce(n.norm_rows, 0) AS norm_rows,
       coalesce(f.raw_avg = n.norm_avg, false) AS same
FROM flat f FULL JOIN norm n ON f.brand = n.brand AND f.year = n.year"""

# ---------------------------------------------------------------- analyses of landed rows

ORIGIN_MISMATCH_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT p.brand, p.brand_origin AS recorded_origin, b.country_name AS listed_country, count(*) AS rows
FROM parsed p JOIN shop_brands b ON b.name = p.brand
WHERE p.brand_origin IS DISTINCT FROM b.country_name GROUP BY 1, 2, 3"""

MONTHLY_PRICE_ALL_YEARS_SQL = "WITH" + LANDED_ROWS_SQL + f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS rows,
       {_mean(_CENTS)} AS price_avg
FROM landed GROUP BY 1, 2 ORDER BY 1, 2"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - date > 30) AS late_rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) - date < 0) AS early_rows,
       CAST(max(CAST(received_at AS DATE) - date) AS INTEGER) AS max_lag
FROM car_sale_rows GROUP BY 1"""

CUSTOMER_CARS_BY_PHONE_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT phone, arg_min(person_name, id) AS person_name, count(*) AS sale_count,
       string_agg(auto, ', ' ORDER BY auto) AS cars
FROM landed GROUP BY phone ORDER BY phone"""

NAMESAKE_NAMES_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT person_name, count(DISTINCT phone) AS phones, count(*) AS rows,
       list(DISTINCT phone ORDER BY phone) AS phone_list
FROM landed GROUP BY person_name HAVING count(DISTINCT phone) >= 2"""

SHARED_PHONES_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT phone, count(DISTINCT person_name) AS names, arg_min(person_name, id) AS kept_name,
       list(DISTINCT person_name ORDER BY person_name) AS name_list
FROM landed GROUP BY phone HAVING count(DISTINCT person_name) >= 2"""

CONFLICTING_CONSUMPTION_MODELS_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
listed AS (SELECT * FROM parsed WHERE brand IN (SELECT name FROM shop_brands))
SELECT l.brand, l.model_name,
       count(DISTINCT l.gasoline_consumption) + max(CASE WHEN l.gasoline_consumption IS NULL THEN 1 ELSE 0 END)
         AS distinct_values,
       m.gasoline_consumption AS kept,
       count(*) FILTER (WHERE l.gasoline_consumption IS NULL) AS null_rows,
       min(l.gasoline_consumption) AS min_value, max(l.gasoline_consumption) AS max_value
FROM listed l JOIN shop_models m ON m.brand = l.brand AND m.model_name = l.model_name
GROUP BY l.brand, l.model_name, m.gasoline_consumption
HAVING count(DISTINCT l.gasoline_consumption) + max(CASE WHEN l.gasoline_consumption IS NULL THEN 1 ELSE 0 END) >= 2"""

UNKNOWN_BRAND_LABELS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT brand, count(*) AS rows, count(DISTINCT auto) AS labels, min(date) AS first_date, max(date) AS last_date
FROM parsed WHERE brand NOT IN (SELECT name FROM shop_brands) GROUP BY brand"""

UNKNOWN_COLORS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT color, count(*) AS rows, min(auto) AS example_label
FROM parsed WHERE brand IN (SELECT name FROM shop_brands) AND color NOT IN (SELECT name FROM shop_colors)
GROUP BY color"""

PHONE_DIGIT_DUPLICATES_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT regexp_replace(phone, '[^0-9]', '', 'g') AS digits, count(DISTINCT phone) AS variants, count(*) AS rows,
       list(DISTINCT phone ORDER BY phone) AS phone_list
FROM landed WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
GROUP BY 1 HAVING count(DISTINCT phone) >= 2"""

LEGACY_ID_CONFLICTS_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT g.id, list_filter([""" + ", ".join(
    f"CASE WHEN g.{c} IS DISTINCT FROM f.{c} THEN '{c}' END"
    for c in ["auto", "gasoline_consumption", "price", "date", "person_name", "phone"]) + """], lambda x: x IS NOT NULL)
         AS differing_columns
FROM legacy_sale_rows g JOIN landed f ON f.id = g.id"""

STORED_NAME_CONFLICTS_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT s.customer_id, s.phone, s.person_name AS stored_name,
       list(DISTINCT l.person_name ORDER BY l.person_name) AS raw_names, count(*) AS rows
FROM stored_customers s JOIN landed l ON l.phone = s.phone AND l.person_name <> s.person_name
GROUP BY 1, 2, 3"""

INACTIVE_STORED_CUSTOMERS_SQL = "WITH" + LANDED_ROWS_SQL + """
SELECT customer_id, person_name, phone, created_at FROM stored_customers
WHERE phone NOT IN (SELECT phone FROM landed)"""

# ---------------------------------------------------------------- analyses of loaded sales

ELECTRIC_SHARE_BY_BRAND_SQL = "WITH" + NORMALISED_ROWS_SQL + f""",
per_brand AS (
  SELECT b.name AS brand,
         (SELECT count(*) FROM shop_models m WHERE m.brand = b.name) AS models,
         (SELECT count(*) FROM shop_models m WHERE m.brand = b.name AND m.gasoline_consumption IS NULL)
           AS electric_models,
         (SELECT count(*) FROM shop_sales s WHERE s.brand = b.name) AS sales,
         (SELECT count(*) FROM shop_sales s JOIN shop_models m ON m.brand = s.brand AND m.model_name = s.model_name
          WHERE s.brand = b.name AND m.gasoline_consumption IS NULL) AS electric_sales
  FROM shop_brands b)
SELECT brand, models, electric_models, {_pct('electric_models', 'models')} AS model_pct,
       sales, electric_sales, {_pct('electric_sales', 'sales')} AS sales_pct
FROM per_brand"""

DISCOUNT_BY_BRAND_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT brand, CAST(year(date) AS INTEGER) AS year, count(*) AS sales,
       count(*) FILTER (WHERE discount > 0) AS discounted_sales,
       CAST((2 * sum(CAST(discount * 10 AS HUGEINT)) * 10 + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(18,2))
         AS avg_discount,
       max(discount) AS max_discount,
       CAST(sum({_LIST_CENTS} - {_CENTS}) * 0.01 AS DECIMAL(20,2)) AS discount_given
FROM shop_sales GROUP BY 1, 2"""

COLOR_POPULARITY_SQL = "WITH" + NORMALISED_ROWS_SQL + f""",
per_color AS (SELECT color, CAST(year(date) AS INTEGER) AS year, count(*) AS sales,
                     sum({_CENTS}) AS cents FROM shop_sales GROUP BY 1, 2),
per_year AS (SELECT year, sum(sales) AS year_sales FROM per_color GROUP BY year)
SELECT c.color, c.year, c.sales, {_pct('c.sales', 'y.year_sales')} AS share_pct,
       CAST((2 * c.cents + c.sales) // (2 * c.sales) * 0.01 AS DECIMAL(18,2)) AS avg_price
FROM per_color c JOIN per_year y ON y.year = c.year"""

MODEL_CATALOG_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT m.brand, m.model_name, m.gasoline_consumption, m.gasoline_consumption IS NULL AS is_electric,
       count(s.id) AS sales, CAST(coalesce(sum(s.price), 0) AS DECIMAL(20,2)) AS revenue,
       min(s.date) AS first_sale, max(s.date) AS last_sale
FROM shop_models m LEFT JOIN shop_sales s ON s.brand = m.brand AND s.model_name = m.model_name
GROUP BY 1, 2, 3"""

TOP_MODELS_BY_REVENUE_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT year, brand, model_name, revenue, sales, rank FROM (
  SELECT year, brand, model_name, revenue, sales,
         CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, brand, model_name,
               CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(*) AS sales
        FROM shop_sales GROUP BY 1, 2, 3))
WHERE rank <= 10"""

CUSTOMER_PURCHASE_SUMMARY_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT s.phone, c.person_name, count(*) AS sales, CAST(sum(s.price) AS DECIMAL(20,2)) AS total_paid,
       {_mean('CAST(s.price * 100 AS HUGEINT)')} AS avg_paid, min(s.date) AS first_sale, max(s.date) AS last_sale,
       count(DISTINCT (s.brand, s.model_name)) AS distinct_models
FROM shop_sales s JOIN shop_customers c ON c.phone = s.phone GROUP BY 1, 2"""

REPEAT_BUYERS_SQL = "WITH" + NORMALISED_ROWS_SQL + """
SELECT s.phone, c.person_name, count(*) AS sales, min(s.date) AS first_sale, max(s.date) AS last_sale,
       CAST(max(s.date) - min(s.date) AS INTEGER) AS span_days
FROM shop_sales s JOIN shop_customers c ON c.phone = s.phone GROUP BY 1, 2 HAVING count(*) >= 2"""

PHONE_PREFIX_BUYER_COUNTS_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
codes AS (
  SELECT CASE WHEN starts_with(phone, '+') THEN regexp_extract(phone, '^\\+([0-9]*)', 1) END AS calling_code,
         1 AS s, 0 AS c FROM landed
  UNION ALL
  SELECT CASE WHEN starts_with(phone, '+') THEN regexp_extract(phone, '^\\+([0-9]*)', 1) END, 0, 1
  FROM shop_customers)
SELECT calling_code, CAST(sum(s) AS BIGINT) AS sale_rows, CAST(sum(c) AS BIGINT) AS customers
FROM codes GROUP BY 1"""

# ---------------------------------------------------------------- repeated loads

NORMALIZE_RERUN_SKIP_LOADED_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
sizes AS (
  SELECT 'countries' AS table_name, (SELECT count(DISTINCT name) FROM country_list) AS n, 1 AS k
  UNION ALL SELECT 'colors', (SELECT count(*) FROM shop_colors), 1
  UNION ALL SELECT 'brands', (SELECT count(*) FROM shop_brands), 1
  UNION ALL SELECT 'customers', (SELECT count(*) FROM shop_customers), 1
  UNION ALL SELECT 'car_models', (SELECT count(*) FROM shop_models), 1
  UNION ALL SELECT 'sales', (SELECT count(*) FROM shop_sales), 2)
SELECT table_name, n AS rows_after_first, n * k AS rows_after_second, n * k AS rows_after_third FROM sizes"""

NORMALIZE_ONTO_STORED_CUSTOMERS_SQL = "WITH" + LANDED_ROWS_SQL + """,
new_phones AS (
  SELECT phone, person_name FROM (
    SELECT phone, person_name, row_number() OVER (PARTITION BY phone ORDER BY id) AS rn FROM landed)
  WHERE rn = 1 AND phone NOT IN (SELECT phone FROM stored_customers))
SELECT customer_id, person_name, phone, true AS is_stored FROM stored_customers
UNION ALL
SELECT (SELECT max(customer_id) FROM stored_customers) + row_number() OVER (ORDER BY phone), person_name, phone,
       false
FROM new_phones"""

QUARANTINE_REASONS_SQL = """
WITH flagged AS (
  SELECT id, received_at, list_filter([""" + ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" if c not in ("price", "discount") else
     f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END, "
     f"CASE WHEN abs({c}) >= {'100000000' if c == 'price' else '100'} THEN 'overflow:{c}' END"
     for c in _REQUIRED]) + """], lambda x: x IS NOT NULL) AS problems
  FROM car_sale_rows)
SELECT array_to_string(problems, ';') AS reason, count(*) AS rows, count(DISTINCT id) AS ids,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM flagged WHERE len(problems) > 0 GROUP BY 1"""

SALES_BY_COUNTRY_YEAR_SQL = "WITH" + NORMALISED_ROWS_SQL + f"""
SELECT country_name AS country, CAST(year(date) AS INTEGER) AS year, count(*) AS sales,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, {_mean(_CENTS)} AS avg_price
FROM shop_sales GROUP BY 1, 2"""

MODEL_NAME_VARIANTS_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
names AS (SELECT brand, model_name, count(*) AS n FROM parsed
          WHERE brand IN (SELECT name FROM shop_brands) GROUP BY 1, 2)
SELECT brand, trim(regexp_replace(regexp_replace(lower(model_name), '\\s+', ' ', 'g'), '[ ,]+$', ''), ' ')
         AS folded,
       count(*) AS variants, sum(n) AS rows, list(model_name ORDER BY model_name) AS model_names
FROM names GROUP BY 1, 2 HAVING count(*) >= 2"""

# ---------------------------------------------------------------- histories and corrections

BRAND_SWITCHING_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
history AS (
  SELECT phone, brand AS to_brand, lag(brand) OVER w AS from_brand, date - lag(date) OVER w AS days
  FROM shop_sales WINDOW w AS (PARTITION BY phone ORDER BY date, id))
SELECT from_brand, to_brand, count(*) AS moves, count(DISTINCT phone) AS customers,
       CAST((200 * CAST(sum(days) AS HUGEINT) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(18,2)) AS avg_days
FROM history WHERE from_brand IS NOT NULL GROUP BY 1, 2"""

_RAW_VALUES = "auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin"

APPLY_SALE_CORRECTIONS_SQL = "WITH" + NORMALISED_ROWS_SQL + f""",
latest AS (
  SELECT id, auto, gasoline_consumption, CAST(price AS DECIMAL(10,2)) AS price, date, person_name, phone,
         CAST(discount AS DECIMAL(3,1)) AS discount, brand_origin
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, auto, price, date, person_name, phone, discount,
                                 brand_origin NULLS FIRST, gasoline_consumption NULLS FIRST) AS rn
    FROM car_sale_rows
    WHERE auto IS NOT NULL AND price IS NOT NULL AND date IS NOT NULL AND person_name IS NOT NULL AND phone IS NOT NULL
      AND discount IS NOT NULL AND abs(price) < 100000000 AND abs(discount) < 100)
  WHERE rn = 1),
corrected AS (SELECT id, {_RAW_VALUES} FROM latest EXCEPT SELECT id, {_RAW_VALUES} FROM landed),
current_rows AS (
  SELECT *, split_part(auto, ' ', 1) AS brand, trim(split_part(auto, ',', 2), ' ') AS color,
         CASE WHEN auto = '' THEN NULL
              ELSE array_to_string(string_split(auto, ' ')[2:len(string_split(auto, ' ')) - 1], ' ') END AS model_name
  FROM (SELECT *, true AS corrected FROM corrected
        UNION ALL SELECT id, {_RAW_VALUES}, false FROM landed WHERE id NOT IN (SELECT id FROM corrected))),
customers AS (
  SELECT * FROM shop_customers
  UNION ALL SELECT phone, arg_min(person_name, id) FROM corrected WHERE phone NOT IN (SELECT phone FROM shop_customers) GROUP BY phone),
models AS (
  SELECT * FROM shop_models
  UNION ALL SELECT brand, model_name, gasoline_consumption FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, model_name ORDER BY id) AS rn FROM current_rows
    WHERE corrected AND (brand, model_name) NOT IN (SELECT (brand, model_name) FROM shop_models))
  WHERE rn = 1),
keys AS (SELECT id, row_number() OVER (ORDER BY id) AS sale_id FROM shop_sales)
SELECT s.id AS source_id,
       coalesce(k.sale_id, (SELECT count(*) FROM keys) + row_number() OVER (PARTITION BY k.sale_id IS NULL ORDER BY s.id)) AS sale_id,
       c.person_name, s.phone, s.brand, s.model_name, s.color, b.country_name AS country, m.gasoline_consumption,
       s.price, s.date AS sale_date, s.discount, s.corrected
FROM current_rows s JOIN shop_brands b ON b.name = s.brand JOIN shop_colors l ON l.name = s.color
JOIN customers c ON c.phone = s.phone JOIN models m ON m.brand = s.brand AND m.model_name = s.model_name
LEFT JOIN keys k ON k.id = s.id"""

CUSTOMER_COHORTS_SQL = "WITH" + NORMALISED_ROWS_SQL + f""",
firsts AS (SELECT phone, min(year(date)) AS first_year FROM shop_sales GROUP BY phone),
sizes AS (SELECT first_year, count(*) AS customers FROM firsts GROUP BY 1),
active AS (
  SELECT first_year, year(date) AS year, count(DISTINCT phone) AS customers, count(*) AS sales, sum(price) AS revenue
  FROM shop_sales JOIN firsts USING (phone) GROUP BY 1, 2)
SELECT CAST(a.first_year AS INTEGER) AS first_year, CAST(a.year AS INTEGER) AS year, s.customers AS cohort_customers, a.customers AS active_customers,
       {_pct('a.customers', 's.customers')} AS active_share, a.sales, CAST(a.revenue AS DECIMAL(20,2)) AS revenue
FROM active a JOIN sizes s ON s.first_year = a.first_year"""

MONTHLY_PRICE_REVISIONS_SQL = "WITH" + LANDED_ROWS_SQL + f""",
pairs AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, CAST(date_trunc('month', received_at) AS DATE) AS received_month, count(*) AS new_rows
  FROM landed GROUP BY 1, 2),
means AS (
  SELECT p.sale_month, p.received_month, p.new_rows, count(*) AS rows_so_far, {_mean(_CENTS)} AS price_avg
  FROM pairs p JOIN landed l ON date_trunc('month', l.date) = p.sale_month AND date_trunc('month', l.received_at) <= p.received_month
  GROUP BY 1, 2, 3)
SELECT *, CAST(price_avg - lag(price_avg) OVER (PARTITION BY sale_month ORDER BY received_month) AS DECIMAL(18,2)) AS change FROM means"""

# Dropped rows whose label names a listed brand, a model and a listed colour when read without regard to case and spacing.
RECOVER_DROPPED_SALES_SQL = "WITH" + NORMALISED_ROWS_SQL + """,
dropped AS (
  SELECT * EXCLUDE (brand, model_name, color), trim(regexp_replace(auto, '[\\x09-\\x0D\\x{85}\\p{Z}]+', ' ', 'g'), ' ') AS label
  FROM parsed WHERE brand NOT IN (SELECT name FROM shop_brands) OR color NOT IN (SELECT name FROM shop_colors)),
branded AS (
  SELECT d.*, b.name AS brand, b.country_name, regexp_extract(label, '[^,]*$') AS last,
         row_number() OVER (PARTITION BY id ORDER BY length(b.name) DESC, starts_with(label, b.name) DESC, b.list_pos) AS brand_no
  FROM dropped d
  JOIN (SELECT s.*, (SELECT min(list_pos) FROM brand_list l WHERE l.name = s.name) AS list_pos FROM shop_brands s) b
    ON starts_with(lower(label), lower(b.name) || ' ')),
colored AS (
  SELECT b.*, c.name AS color, CASE WHEN contains(label, ',') THEN length(last) ELSE length(c.name) END AS tail,
         row_number() OVER (PARTITION BY id ORDER BY length(c.name) DESC, ends_with(label, c.name) DESC, c.list_pos) AS color_no
  FROM branded b
  JOIN (SELECT name, min(list_pos) AS list_pos FROM color_list GROUP BY name) c
    ON CASE WHEN contains(label, ',') THEN lower(trim(last, ' ')) = lower(c.name) ELSE ends_with(lower(label), ' ' || lower(c.name)) END
  WHERE brand_no = 1),
split AS (
  SELECT *, trim(substring(label, length(brand) + 1, greatest(length(label) - length(brand) - tail, 0)), ' ,') AS model
  FROM colored WHERE color_no = 1),
recovered AS (SELECT *, regexp_replace(model || ', ' || color, ' [^ ]*$', '') AS model_name FROM split WHERE model <> ''),
models AS (
  SELECT * FROM shop_models
  UNION ALL SELECT brand, model_name, gasoline_consumption FROM (
    SELECT *, row_number() OVER (PARTITION BY brand, model_name ORDER BY id) AS rn FROM recovered
    WHERE (brand, model_name) NOT IN (SELECT (brand, model_name) FROM shop_models WHERE model_name IS NOT NULL))
  WHERE rn = 1)
SELECT r.id AS source_id, (SELECT count(*) FROM shop_sales) + row_number() OVER (ORDER BY r.id) AS sale_id, c.person_name, r.phone, r.brand, r.model_name,
       r.color, r.country_name AS country, m.gasoline_consumption, r.price, r.date AS sale_date, r.discount
FROM recovered r JOIN shop_customers c ON c.phone = r.phone JOIN models m ON m.brand = r.brand AND m.model_name = r.model_name"""
