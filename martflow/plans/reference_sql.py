"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over the raw tables, registered as views
under their table names. They restate the run semantics directly in SQL,
using window functions instead of the engine's aggregate-based plans, and
serve as an independent check of the Spark jobs. Jobs whose output carries
surrogate keys (whose values are not fixed) or approximate values have no
reference SQL.
"""

# Validated layer written as CTEs: labelled rows, per-(key, run) winners, first
# valid run per key, and the validated tables after the last run.
VALIDATED_CTES = """
c_lab AS (
  SELECT *, time_bucket(INTERVAL '5 minutes', _load_timestamp) AS run,
    CASE WHEN customer_id IS NULL THEN 'Missing customer_id'
         WHEN name IS NULL OR trim(name, ' ') = '' THEN 'Missing or empty full_name'
         WHEN city IS NULL OR trim(city, ' ') = '' THEN 'Missing or empty city'
         WHEN signup_date IS NULL THEN 'Missing signup_date' END AS err
  FROM customer_feed),
c_hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, run ORDER BY _load_timestamp DESC,
      _source_file DESC, name DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM c_lab WHERE err IS NULL) WHERE rn = 1),
c_first AS (SELECT customer_id, min(run) AS avail FROM c_hist GROUP BY customer_id),
valid_customers AS (
  SELECT customer_id, name, upper(city) AS city, signup_date, _load_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY run DESC) AS r FROM c_hist) WHERE r = 1),
p_lab AS (
  SELECT *, time_bucket(INTERVAL '5 minutes', _load_timestamp) AS run,
    CASE WHEN product_id IS NULL THEN 'Missing product_id'
         WHEN product_name IS NULL OR trim(product_name, ' ') = '' THEN 'Missing product_name'
         WHEN category IS NULL OR trim(category, ' ') = '' THEN 'Missing category'
         WHEN price IS NULL OR price <= 0 THEN 'Price is NULL or <= 0' END AS err
  FROM product_feed),
p_hist AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run) AS k,
            row_number() OVER (PARTITION BY product_id ORDER BY run DESC) AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, run ORDER BY _load_timestamp DESC,
      _source_file DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
    FROM p_lab WHERE err IS NULL) WHERE rn = 1),
p_first AS (SELECT product_id, run AS avail FROM p_hist WHERE k = 1),
valid_products AS (
  SELECT f.product_id, f.product_name, upper(l.category) AS category, l.price, f._load_timestamp
  FROM p_hist f JOIN p_hist l ON f.product_id = l.product_id AND f.k = 1 AND l.r = 1),
o_lab AS (
  SELECT o.*, time_bucket(INTERVAL '5 minutes', o._load_timestamp) AS run,
    CASE WHEN o.order_id IS NULL THEN 'Missing order_id'
         WHEN o.order_date IS NULL THEN 'Missing order_date'
         WHEN o.total_amount IS NULL OR o.total_amount <= 0 THEN 'total_amount is NULL or <= 0'
         WHEN o.customer_id IS NULL OR cf.avail IS NULL
              OR cf.avail > time_bucket(INTERVAL '5 minutes', o._load_timestamp)
           THEN 'customer_id is NULL or Invalid FK' END AS err
  FROM order_feed o LEFT JOIN c_first cf ON o.customer_id = cf.customer_id),
o_hist AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run) AS k,
            row_number() OVER (PARTITION BY order_id ORDER BY run DESC) AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, run ORDER BY _load_timestamp DESC,
      _source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM o_lab WHERE err IS NULL) WHERE rn = 1),
o_first AS (SELECT order_id, run AS avail FROM o_hist WHERE k = 1),
valid_orders AS (
  SELECT f.order_id, f.customer_id, f.order_date, l.total_amount, f._load_timestamp
  FROM o_hist f JOIN o_hist l ON f.order_id = l.order_id AND f.k = 1 AND l.r = 1),
i_lab AS (
  SELECT i.*, time_bucket(INTERVAL '5 minutes', i._load_timestamp) AS run,
    CASE WHEN i.order_item_id IS NULL THEN 'Missing order_item_id'
         WHEN i.quantity IS NULL OR i.quantity <= 0 THEN 'quantity is NULL or <= 0'
         WHEN i.order_id IS NULL OR ofr.avail IS NULL
              OR ofr.avail > time_bucket(INTERVAL '5 minutes', i._load_timestamp)
           THEN 'order_id is NULL or Invalid FK'
         WHEN i.product_id IS NULL OR pf.avail IS NULL
              OR pf.avail > time_bucket(INTERVAL '5 minutes', i._load_timestamp)
           THEN 'product_id is NULL or Invalid FK' END AS err
  FROM order_item_feed i LEFT JOIN o_first ofr ON i.order_id = ofr.order_id
  LEFT JOIN p_first pf ON i.product_id = pf.product_id),
i_hist AS (
  SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY run) AS k,
            row_number() OVER (PARTITION BY order_item_id ORDER BY run DESC) AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id, run ORDER BY _load_timestamp DESC,
      _source_file DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM i_lab WHERE err IS NULL) WHERE rn = 1),
valid_order_items AS (
  SELECT f.order_item_id, f.order_id, f.product_id, l.quantity, f._load_timestamp
  FROM i_hist f JOIN i_hist l ON f.order_item_id = l.order_item_id AND f.k = 1 AND l.r = 1),
a_lab AS (
  SELECT a.*, time_bucket(INTERVAL '5 minutes', a._load_timestamp) AS run,
    CASE WHEN a.activity_id IS NULL THEN 'Missing activity_id'
         WHEN a.activity_type IS NULL OR trim(a.activity_type, ' ') = '' THEN 'Missing activity_type'
         WHEN a.activity_time IS NULL THEN 'Missing activity_time'
         WHEN a.customer_id IS NULL OR cf.avail IS NULL
              OR cf.avail > time_bucket(INTERVAL '5 minutes', a._load_timestamp)
           THEN 'customer_id is NULL or Invalid FK' END AS err
  FROM activity_feed a LEFT JOIN c_first cf ON a.customer_id = cf.customer_id),
a_hist AS (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY run) AS k,
            row_number() OVER (PARTITION BY activity_id ORDER BY run DESC) AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id, run ORDER BY _load_timestamp DESC,
      _source_file DESC, customer_id DESC NULLS LAST, activity_type DESC NULLS LAST,
      activity_time DESC NULLS LAST) AS rn
    FROM a_lab WHERE err IS NULL) WHERE rn = 1),
valid_user_activity AS (
  SELECT f.activity_id, f.customer_id, l.activity_type, f.activity_time, f._load_timestamp
  FROM a_hist f JOIN a_hist l ON f.activity_id = l.activity_id AND f.k = 1 AND l.r = 1)
"""


def _with(body: str) -> str:
    return "WITH " + VALIDATED_CTES + body


VALIDATED_CUSTOMERS = _with("SELECT * FROM valid_customers")
VALIDATED_PRODUCTS = _with("SELECT * FROM valid_products")
VALIDATED_ORDERS = _with("SELECT * FROM valid_orders")
VALIDATED_ORDER_ITEMS = _with("SELECT * FROM valid_order_items")
VALIDATED_ACTIVITY = _with("SELECT * FROM valid_user_activity")

VALIDATED_CUSTOMERS_AS_OF_RUN = """
WITH c_lab AS (
  SELECT *, time_bucket(INTERVAL '5 minutes', _load_timestamp) AS run FROM customer_feed
  WHERE time_bucket(INTERVAL '5 minutes', _load_timestamp) <= TIMESTAMP '2024-03-31 23:59:59'),
ok AS (SELECT * FROM c_lab WHERE customer_id IS NOT NULL AND trim(coalesce(name, ''), ' ') <> ''
       AND trim(coalesce(city, ''), ' ') <> '' AND signup_date IS NOT NULL)
SELECT customer_id, name, upper(city) AS city, signup_date, _load_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _load_timestamp DESC, _source_file DESC,
    name DESC, city DESC, signup_date DESC) AS r FROM ok) WHERE r = 1
"""

DATA_QUALITY_RUN = _with("""
, labs AS (
  SELECT 'customers' AS source_table, run, err FROM c_lab UNION ALL
  SELECT 'products', run, err FROM p_lab UNION ALL
  SELECT 'orders', run, err FROM o_lab UNION ALL
  SELECT 'order_items', run, err FROM i_lab UNION ALL
  SELECT 'user_activity', run, err FROM a_lab),
hists AS (
  SELECT 'customers' AS source_table, c.run, c.run = f.avail AS ins FROM c_hist c JOIN c_first f USING (customer_id)
  UNION ALL SELECT 'products', run, k = 1 FROM p_hist
  UNION ALL SELECT 'orders', run, k = 1 FROM o_hist
  UNION ALL SELECT 'order_items', run, k = 1 FROM i_hist
  UNION ALL SELECT 'user_activity', run, k = 1 FROM a_hist),
r AS (SELECT source_table, run, count(*) AS rows_read, count(err) AS rows_rejected FROM labs GROUP BY ALL),
m AS (SELECT source_table, run, count(*) AS keys_merged, count_if(ins) AS keys_inserted FROM hists GROUP BY ALL)
SELECT r.run AS run_start, r.source_table, r.rows_read, r.rows_rejected,
       coalesce(m.keys_merged, 0) AS keys_merged, coalesce(m.keys_inserted, 0) AS keys_inserted
FROM r LEFT JOIN m USING (source_table, run)
""")


def _anomaly(body: str) -> str:
    return _with(body)


SALES_SPIKE_DAYS = _anomaly("""
, d AS (SELECT order_date, sum(total_amount) AS rev FROM valid_orders GROUP BY order_date)
SELECT 'SALES_SPIKE' AS rule_name, strftime(order_date, '%Y-%m-%d') AS business_key,
       'High daily sales: ' || CAST(rev AS VARCHAR) AS anomaly_desc
FROM d, (SELECT sum(rev) AS t, count(*) AS n FROM d) s WHERE d.rev * s.n > 2 * s.t
""")

HIGH_SPENDER_CUSTOMERS = _anomaly("""
, d AS (SELECT customer_id, sum(total_amount) AS total FROM valid_orders GROUP BY customer_id)
SELECT 'HIGH_SPENDER' AS rule_name, customer_id AS business_key,
       'Customer spent unusually high: ' || CAST(total AS VARCHAR) AS anomaly_desc
FROM d, (SELECT sum(total) AS t, count(*) AS n FROM d) s WHERE d.total * s.n > 3 * s.t
""")

INACTIVE_CUSTOMERS = _anomaly("""
SELECT 'INACTIVE_CUSTOMER' AS rule_name, customer_id AS business_key, 'No activity in last 30 days' AS anomaly_desc
FROM valid_customers c WHERE NOT EXISTS (
  SELECT 1 FROM valid_orders o WHERE o.customer_id = c.customer_id
  AND o.order_date >= DATE '2024-06-30' - INTERVAL 30 DAY)
""")

ORDER_VALUE_OUTLIERS = _anomaly("""
SELECT 'ORDER_OUTLIER' AS rule_name, order_id AS business_key,
       'High order value: ' || CAST(total_amount AS VARCHAR) AS anomaly_desc
FROM valid_orders, (SELECT sum(total_amount) AS t, count(*) AS n FROM valid_orders) s
WHERE total_amount * s.n > 3 * s.t
""")

PRODUCTS_WITHOUT_RECENT_SALES = _anomaly("""
SELECT 'PRODUCT_NO_SALES' AS rule_name, product_id AS business_key, 'No sales in last 30 days' AS anomaly_desc
FROM valid_products p WHERE product_id NOT IN (
  SELECT i.product_id FROM valid_order_items i JOIN valid_orders o USING (order_id)
  WHERE o.order_date >= DATE '2024-06-30' - INTERVAL 30 DAY)
""")

LOW_ACTIVITY_CUSTOMERS = _anomaly("""
SELECT 'LOW_ACTIVITY' AS rule_name, customer_id AS business_key, 'Very low activity count' AS anomaly_desc
FROM valid_user_activity GROUP BY customer_id HAVING count(*) < 2
""")

ORDER_AMOUNT_RECONCILIATION = _with("""
, v AS (SELECT i.order_id, count(*) AS n, sum(i.quantity * p.price) AS value
        FROM valid_order_items i JOIN valid_products p USING (product_id) GROUP BY i.order_id)
SELECT o.order_id, o.total_amount AS header_amount, coalesce(v.n, 0) AS item_count,
       CAST(coalesce(v.value, 0) AS DECIMAL(22,2)) AS item_total,
       CAST(o.total_amount - coalesce(v.value, 0) AS DECIMAL(22,2)) AS difference,
       CASE WHEN coalesce(v.n, 0) = 0 THEN 'NO_ITEMS'
            WHEN o.total_amount - coalesce(v.value, 0) = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM valid_orders o LEFT JOIN v USING (order_id)
""")

SIGNUP_TO_FIRST_ORDER = _with("""
SELECT c.customer_id, c.signup_date, min(o.order_date) AS first_order_date,
       CAST(min(o.order_date) - c.signup_date AS INTEGER) AS days_to_first_order
FROM valid_customers c JOIN valid_orders o USING (customer_id) GROUP BY c.customer_id, c.signup_date
""")

REPEAT_PURCHASE_RATE = _with("""
, m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM valid_orders),
f AS (SELECT customer_id, min(order_month) AS first_month FROM m GROUP BY customer_id),
a AS (SELECT order_month, count(*) AS buyers, count_if(first_month < order_month) AS repeat_buyers
      FROM m JOIN f USING (customer_id) GROUP BY order_month)
SELECT order_month, buyers, repeat_buyers,
       floor((repeat_buyers * 20000 + buyers) / (2 * buyers)) / 100.0 AS repeat_rate_pct FROM a
""")

SIGNUP_COHORT_RETENTION = _with("""
, c AS (SELECT customer_id, signup_date, date_trunc('month', signup_date)::DATE AS cohort_month FROM valid_customers),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
o AS (SELECT DISTINCT o.customer_id, c.cohort_month,
        CAST(datediff('month', c.cohort_month, date_trunc('month', o.order_date)) AS INTEGER) AS month_offset
      FROM valid_orders o JOIN c USING (customer_id) WHERE o.order_date >= c.signup_date),
a AS (SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS active_customers
      FROM o GROUP BY ALL)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_customers,
       floor((a.active_customers * 20000 + s.cohort_size) / (2 * s.cohort_size)) / 100.0 AS retention_pct
FROM a JOIN s USING (cohort_month)
""")

MONTHLY_REVENUE_GROWTH = _with("""
, sales AS (
  SELECT o.order_date AS date_id, CAST(i.quantity * p.price AS DECIMAL(12,2)) AS total_amount
  FROM valid_order_items i JOIN valid_orders o USING (order_id) JOIN valid_products p USING (product_id)),
cal AS (SELECT d::DATE AS date_id FROM range(DATE '2020-01-01', DATE '2020-01-01' + INTERVAL 3650 DAY,
        INTERVAL 1 DAY) t(d)),
m AS (SELECT year(s.date_id) AS year, month(s.date_id) AS month, strftime(s.date_id, '%b') AS month_name,
             CAST(sum(total_amount) AS DECIMAL(22,2)) AS monthly_revenue
      FROM sales s JOIN cal USING (date_id) GROUP BY ALL),
g AS (SELECT *, lag(monthly_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM m)
SELECT CAST(year AS INTEGER) AS year, month_name, monthly_revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
            ELSE CAST(monthly_revenue - prev_month_revenue AS DOUBLE) / CAST(prev_month_revenue AS DOUBLE) * 100.0
       END AS mom_growth_percentage
FROM g ORDER BY year DESC, month DESC
""")

TOP_CUSTOMERS_BY_REVENUE = _with("""
, sales AS (
  SELECT o.customer_id, CAST(i.quantity * p.price AS DECIMAL(12,2)) AS total_amount
  FROM valid_order_items i JOIN valid_orders o USING (order_id) JOIN valid_products p USING (product_id)),
r AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM sales GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank_no, customer_id, revenue
FROM r ORDER BY revenue DESC, customer_id LIMIT 10
""")

APPROX_TOP_PRODUCTS = _with("""
, u AS (SELECT product_id, CAST(sum(quantity) AS DOUBLE) AS approx_units FROM valid_order_items GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY approx_units DESC, product_id) AS INTEGER) AS rank_no, product_id,
       approx_units
FROM u ORDER BY approx_units DESC, product_id LIMIT 20
""")

RAW_FEED_PROFILE_TEMPLATE = """
SELECT '{table}' AS feed, '{column}' AS column_name, count(*) AS rows, count(*) - count({column}) AS nulls,
       {blanks} AS blanks, count(DISTINCT {column}) AS distinct_values FROM {table}
"""

RAW_FEED_COLUMNS = {
    "customer_feed": (("customer_id", True), ("name", True), ("city", True), ("signup_date", False)),
    "product_feed": (("product_id", True), ("product_name", True), ("category", True), ("price", False)),
    "order_feed": (("order_id", True), ("customer_id", True), ("order_date", False), ("total_amount", False)),
    "order_item_feed": (("order_item_id", True), ("order_id", True), ("product_id", True), ("quantity", False)),
    "activity_feed": (("activity_id", True), ("customer_id", True), ("activity_type", True),
                      ("activity_time", False)),
}


def _raw_feed_profile() -> str:
    parts = []
    for table, cols in RAW_FEED_COLUMNS.items():
        for column, text in cols + (("_load_timestamp", False), ("_source_file", True)):
            blanks = f"count_if(trim({column}, ' ') = '')" if text else "0"
            parts.append(RAW_FEED_PROFILE_TEMPLATE.format(table=table, column=column, blanks=blanks))
    return " UNION ALL ".join(parts)


RAW_FEED_PROFILE = _raw_feed_profile()

REPEATED_KEY_REPORT = " UNION ALL ".join(f"""
SELECT '{feed}' AS feed, {cols[0]} AS business_key, count(*) AS row_count,
       count(DISTINCT ({', '.join(cols)})) AS distinct_records, count(DISTINCT _source_file) AS file_count,
       min(_load_timestamp) AS first_load, max(_load_timestamp) AS last_load
FROM {table} WHERE {cols[0]} IS NOT NULL GROUP BY {cols[0]} HAVING count(*) > 1
""" for feed, table, cols in (
    ("customers", "customer_feed", ("customer_id", "name", "city", "signup_date")),
    ("products", "product_feed", ("product_id", "product_name", "category", "price")),
    ("orders", "order_feed", ("order_id", "customer_id", "order_date", "total_amount")),
    ("order_items", "order_item_feed", ("order_item_id", "order_id", "product_id", "quantity")),
    ("user_activity", "activity_feed", ("activity_id", "customer_id", "activity_type", "activity_time"))))

ACTIVITY_LOAD_LATENCY = """
SELECT CAST(_load_timestamp AS DATE) AS load_day, count(*) AS rows, count(activity_time) AS timed_rows,
       count_if(epoch_us(_load_timestamp) - epoch_us(activity_time) > 86400000000) AS late_rows,
       CAST(floor(max(epoch_us(_load_timestamp) - epoch_us(activity_time)) / 86400000000) AS BIGINT) AS max_lag_days
FROM activity_feed GROUP BY 1
"""

LANDED_FILE_INVENTORY = """
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '^landing/([^/]*)/', 1) AS feed, min(landed_at) AS landed_at,
         count(*) AS line_count, count_if(line_number > 1 AND line <> '') AS data_records,
         sum(octet_length(encode(line)) + 1) AS size_bytes
  FROM landed_lines GROUP BY file_path)
SELECT file_path, feed, feed <> '' AND regexp_full_match(file_path, '.*' || feed || '.*\\.csv') AS matches_pattern,
       landed_at, line_count, data_records, CAST(size_bytes AS BIGINT) AS size_bytes FROM f
"""

DQ_REJECT_SUMMARY = _with("""
, rej AS (
  SELECT 'customers' AS source_table, customer_id AS business_key, err, run FROM c_lab WHERE err IS NOT NULL
  UNION ALL SELECT 'products', product_id, err, run FROM p_lab WHERE err IS NOT NULL
  UNION ALL SELECT 'orders', order_id, err, run FROM o_lab WHERE err IS NOT NULL
  UNION ALL SELECT 'order_items', order_item_id, err, run FROM i_lab WHERE err IS NOT NULL
  UNION ALL SELECT 'user_activity', activity_id, err, run FROM a_lab WHERE err IS NOT NULL)
SELECT CAST(run + INTERVAL 5 MINUTE AS DATE) AS reject_day, source_table, err AS error_message,
       count(*) AS rejected_rows, count(DISTINCT business_key) AS distinct_keys
FROM rej GROUP BY ALL
""")

SALES_CTES = """
, sales AS (
  SELECT i.order_item_id, o.order_id, o.customer_id, i.product_id, o.order_date AS date_id, o.order_date,
         i.quantity, CAST(i.quantity * p.price AS DECIMAL(12,2)) AS total_amount
  FROM valid_order_items i JOIN valid_orders o USING (order_id) JOIN valid_products p USING (product_id)),
cal AS (
  SELECT d::DATE AS date_id, year(d) AS year, quarter(d) AS quarter, month(d) AS month,
         strftime(d, '%a') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(DATE '2020-01-01', DATE '2020-01-01' + INTERVAL 3650 DAY, INTERVAL 1 DAY) t(d)),
cver AS (
  SELECT customer_id, run, name, city FROM (
    SELECT customer_id, run, name, upper(city) AS city,
           lag(name) OVER w AS pn, lag(upper(city)) OVER w AS pc, row_number() OVER w AS rn
    FROM c_hist WINDOW w AS (PARTITION BY customer_id ORDER BY run))
  WHERE rn = 1 OR pn IS DISTINCT FROM name OR pc IS DISTINCT FROM city),
pst AS (
  SELECT f.product_id, h.run, f.product_name, upper(h.category) AS category, h.price
  FROM p_hist h JOIN p_hist f ON f.product_id = h.product_id AND f.k = 1),
pver AS (
  SELECT product_id, run, product_name, category, price FROM (
    SELECT *, lag(category) OVER w AS pcat, lag(price) OVER w AS pp, row_number() OVER w AS rn
    FROM pst WINDOW w AS (PARTITION BY product_id ORDER BY run))
  WHERE rn = 1 OR pcat IS DISTINCT FROM category OR pp IS DISTINCT FROM price),
ins AS (SELECT order_item_id, run AS ins_run FROM i_hist WHERE k = 1),
sales_v AS (
  SELECT s.*, c.city, pv.category FROM sales s JOIN ins USING (order_item_id)
  JOIN (SELECT s2.order_item_id, c.city, row_number() OVER (PARTITION BY s2.order_item_id ORDER BY c.run DESC) AS r
        FROM sales s2 JOIN ins i2 USING (order_item_id) JOIN cver c
          ON c.customer_id = s2.customer_id AND c.run <= i2.ins_run) c
    ON c.order_item_id = s.order_item_id AND c.r = 1
  JOIN (SELECT s3.order_item_id, p.category, row_number() OVER (PARTITION BY s3.order_item_id ORDER BY p.run DESC) AS r
        FROM sales s3 JOIN ins i3 USING (order_item_id) JOIN pver p
          ON p.product_id = s3.product_id AND p.run <= i3.ins_run) pv
    ON pv.order_item_id = s.order_item_id AND pv.r = 1)
"""


def _sales(body: str) -> str:
    return _with(SALES_CTES + body)


WEEKDAY_WEEKEND_REVENUE = _sales("""
, per_day AS (SELECT date_id, sum(total_amount) AS rev FROM sales GROUP BY date_id),
agg AS (SELECT day_name, is_weekend, sum(rev) AS revenue, count(*) AS selling_days
        FROM per_day JOIN cal USING (date_id) GROUP BY ALL)
SELECT day_name, is_weekend, CAST(revenue AS DECIMAL(22,2)) AS revenue, selling_days,
       CAST(((2 * CAST(revenue * 100 AS BIGINT) + selling_days) // (2 * selling_days)) / 100.0 AS DECIMAL(22,2))
         AS avg_daily_revenue
FROM agg
""")

REVENUE_CALENDAR_ROLLUP = _sales("""
SELECT year, quarter, month,
       CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_id) AS orders
FROM sales JOIN cal USING (date_id) GROUP BY ROLLUP (year, quarter, month)
""")

CITY_REVENUE = _sales("""
SELECT city, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT order_id) AS orders
FROM sales_v GROUP BY city
""")

CATEGORY_AOV = _sales("""
, a AS (SELECT category, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
               count(DISTINCT order_id) AS total_unique_orders FROM sales_v GROUP BY category)
SELECT category, total_revenue, total_unique_orders,
       CAST(((2 * CAST(total_revenue * 100 AS BIGINT) + total_unique_orders) // (2 * total_unique_orders)) / 100.0
            AS DECIMAL(16,2)) AS category_aov
FROM a ORDER BY category_aov DESC
""")

DAILY_CATEGORY_REVENUE = _sales("""
SELECT order_date, category, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, sum(quantity) AS units,
       count(DISTINCT order_id) AS orders
FROM sales_v GROUP BY order_date, category
""")

POPULAR_CATEGORIES = _sales("""
, a AS (SELECT category, sum(quantity) AS units_sold, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
        FROM sales_v GROUP BY category)
SELECT category, units_sold, revenue, CAST(rank() OVER (ORDER BY units_sold DESC) AS INTEGER) AS category_rank FROM a
""")

CUSTOMER_CHANGE_LOG = _sales("""
, v2 AS (SELECT *, lag(name) OVER w AS old_name, lag(city) OVER w AS old_city, row_number() OVER w AS k
         FROM cver WINDOW w AS (PARTITION BY customer_id ORDER BY run))
SELECT customer_id, CAST(run AS DATE) AS change_date, old_name, name AS new_name, old_city, city AS new_city,
       old_name IS DISTINCT FROM name AS name_changed, old_city IS DISTINCT FROM city AS city_changed
FROM v2 WHERE k > 1
""")

PRODUCT_PRICE_CHANGES = _sales("""
, v2 AS (SELECT *, lag(price) OVER w AS old_price, lag(category) OVER w AS old_category, row_number() OVER w AS k
         FROM pver WINDOW w AS (PARTITION BY product_id ORDER BY run)),
d AS (SELECT *, CAST((price - old_price) * 100 AS BIGINT) AS dc, CAST(old_price * 100 AS BIGINT) AS oc
      FROM v2 WHERE k > 1)
SELECT product_id, CAST(run AS DATE) AS change_date, old_price, price AS new_price, old_category,
       category AS new_category, sign(dc) * ((2 * abs(dc) * 10000 + oc) // (2 * oc)) / 100.0 AS pct_change
FROM d
""")

CART_TO_ORDER_CONVERSION = _with("""
, carts AS (SELECT customer_id, CAST(activity_time AS DATE) AS d FROM valid_user_activity
            WHERE lower(trim(activity_type, ' ')) = 'add_to_cart'),
conv AS (SELECT c.d, EXISTS (SELECT 1 FROM valid_orders o WHERE o.customer_id = c.customer_id
                             AND o.order_date BETWEEN c.d AND c.d + 7) AS ok FROM carts c)
SELECT date_trunc('month', d)::DATE AS event_month, count(*) AS cart_events, count_if(ok) AS converted_events,
       ((count_if(ok) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS conversion_pct
FROM conv GROUP BY 1
""")

RFM_SCORES = _with("""
, per AS (SELECT customer_id, CAST(DATE '2024-06-30' - max(order_date) AS INTEGER) AS recency_days,
                 count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
          FROM valid_orders WHERE order_date <= DATE '2024-06-30' GROUP BY customer_id),
r AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS br, rank() OVER (ORDER BY frequency) - 1 AS bf,
             rank() OVER (ORDER BY monetary) - 1 AS bm, count(*) OVER () AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary, CAST(1 + (5 * br) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * bf) // n AS INTEGER) AS f_score, CAST(1 + (5 * bm) // n AS INTEGER) AS m_score
FROM r
""")

ACTIVITY_SESSIONS = _with("""
, ev AS (SELECT customer_id, activity_time AS t, lower(trim(activity_type, ' ')) AS ty FROM valid_user_activity),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS s
      FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY t)),
k AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
       count(DISTINCT ty) AS distinct_types
FROM k GROUP BY customer_id, sid
""")

# Job name -> reference SQL.
BY_JOB = {
    "validate_customers": VALIDATED_CUSTOMERS,
    "validate_products": VALIDATED_PRODUCTS,
    "validate_orders": VALIDATED_ORDERS,
    "validate_order_items": VALIDATED_ORDER_ITEMS,
    "validate_activity": VALIDATED_ACTIVITY,
    "validated_customers_as_of_run": VALIDATED_CUSTOMERS_AS_OF_RUN,
    "data_quality_run": DATA_QUALITY_RUN,
    "dq_reject_summary": DQ_REJECT_SUMMARY,
    "sales_spike_days": SALES_SPIKE_DAYS,
    "high_spender_customers": HIGH_SPENDER_CUSTOMERS,
    "inactive_customers": INACTIVE_CUSTOMERS,
    "order_value_outliers": ORDER_VALUE_OUTLIERS,
    "products_without_recent_sales": PRODUCTS_WITHOUT_RECENT_SALES,
    "low_activity_customers": LOW_ACTIVITY_CUSTOMERS,
    "order_amount_reconciliation": ORDER_AMOUNT_RECONCILIATION,
    "signup_to_first_order": SIGNUP_TO_FIRST_ORDER,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE,
    "signup_cohort_retention": SIGNUP_COHORT_RETENTION,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE,
    "approx_top_products": APPROX_TOP_PRODUCTS,
    "raw_feed_profile": RAW_FEED_PROFILE,
    "repeated_key_report": REPEATED_KEY_REPORT,
    "activity_load_latency": ACTIVITY_LOAD_LATENCY,
    "landed_file_inventory": LANDED_FILE_INVENTORY,
    "weekday_weekend_revenue": WEEKDAY_WEEKEND_REVENUE,
    "revenue_calendar_rollup": REVENUE_CALENDAR_ROLLUP,
    "city_revenue": CITY_REVENUE,
    "category_aov": CATEGORY_AOV,
    "daily_category_revenue": DAILY_CATEGORY_REVENUE,
    "popular_categories": POPULAR_CATEGORIES,
    "customer_change_log": CUSTOMER_CHANGE_LOG,
    "product_price_changes": PRODUCT_PRICE_CHANGES,
    "cart_to_order_conversion": CART_TO_ORDER_CONVERSION,
    "rfm_scores": RFM_SCORES,
    "activity_sessions": ACTIVITY_SESSIONS,
}
