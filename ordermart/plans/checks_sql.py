"""DuckDB SQL stating what the staging and mart queries return, over the source tables
registered as views under their names (buyer_accounts, purchase_orders, order_payments).
The test suite runs each statement and compares it with the Spark query."""

# Whole-cell missing-value tokens, as a SQL list.
TOKENS_SQL_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                   "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

# Accepted purchase-time shapes, with clock ranges; the cast checks the calendar.
TIMESTAMP_REGEX_SQL = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?'"


def nt(col: str) -> str:
    """SQL for a column with missing-value tokens turned into NULL."""
    return f"CASE WHEN {col} IN ({TOKENS_SQL_LIST}) THEN NULL ELSE {col} END"


def parse_ts(col: str) -> str:
    """SQL parsing an accepted time text to TIMESTAMP, NULL otherwise."""
    return (f"CASE WHEN regexp_full_match({col}, {TIMESTAMP_REGEX_SQL}) AND substr({col}, 1, 4) <> '0000' "
            f"THEN try_cast({col} AS TIMESTAMP) END")


RAW_CUSTOMERS_SQL = f"""SELECT {nt('customer_id')} AS customer_id, {nt('customer_unique_id')} AS customer_unique_id,
  customer_zip_code_prefix, {nt('customer_city')} AS customer_city, {nt('customer_state')} AS customer_state
FROM buyer_accounts"""

RAW_ORDERS_SQL = f"""SELECT {nt('order_id')} AS order_id, {nt('customer_id')} AS customer_id,
  {nt('order_status')} AS order_status, {nt('order_purchase_timestamp')} AS order_purchase_timestamp,
  {nt('order_approved_at')} AS order_approved_at, {nt('order_delivered_carrier_date')} AS order_delivered_carrier_date,
  {nt('order_delivered_customer_date')} AS order_delivered_customer_date,
  {nt('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM purchase_orders"""

RAW_PAYMENTS_SQL = f"""SELECT {nt('order_id')} AS order_id, payment_sequential, {nt('payment_type')} AS payment_type,
  payment_installments, payment_value FROM order_payments"""

STAGED_CTES_SQL = f"""raw_customers AS ({RAW_CUSTOMERS_SQL}),
raw_orders AS ({RAW_ORDERS_SQL}),
raw_payments AS ({RAW_PAYMENTS_SQL}),
staged_customers AS (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM raw_customers),
staged_orders AS (SELECT DISTINCT order_id, customer_id, order_status,
    {parse_ts('order_purchase_timestamp')} AS order_purchase_timestamp
  FROM raw_orders WHERE order_status IS NOT NULL),
staged_payments AS (SELECT order_id, payment_type, payment_value FROM raw_payments)"""

STAGE_CUSTOMERS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM staged_customers"
STAGE_ORDERS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM staged_orders"
STAGE_PAYMENTS_SQL = f"WITH {STAGED_CTES_SQL} SELECT * FROM staged_payments"

DAILY_REVENUE_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, SUM(p.payment_value) AS daily_revenue
FROM staged_orders o JOIN staged_payments p ON o.order_id = p.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY 1 NULLS LAST"""

# The purchase history from one sorted list of purchases for each person: the list is laid
# out again next to itself shifted by one, which gives every purchase the one before it.
HISTORY_CTES_SQL = f"""{STAGED_CTES_SQL},
lines AS (
  SELECT customer_unique_id, MIN(order_purchase_timestamp) AS earliest,
    list({{'at': order_purchase_timestamp, 'id': order_id}} ORDER BY order_purchase_timestamp NULLS LAST, order_id) AS line
  FROM staged_customers JOIN staged_orders USING (customer_id)
  WHERE order_status = 'delivered' GROUP BY customer_unique_id),
steps AS (
  SELECT customer_unique_id, earliest, unnest(line) AS now,
    unnest(list_concat([NULL], line[1:len(line) - 1])) AS before, unnest(range(1, len(line) + 1)) AS nth
  FROM lines),
history AS (
  SELECT customer_unique_id, now.id AS order_id, nth AS order_seq_num, now.at AS order_purchase_timestamp,
    now.at::DATE AS purchase_date, before.at::DATE AS prev_purchase_date,
    (now.at::DATE - before.at::DATE)::INTEGER AS days_since_prev_order,
    date_trunc('month', earliest)::DATE AS cohort_month
  FROM steps)"""

CUSTOMER_RETENTION_SQL = f"""WITH {HISTORY_CTES_SQL}
SELECT cohort_month, customer_unique_id, days_since_prev_order, order_id, order_seq_num,
  prev_purchase_date, purchase_date FROM history"""



# --- cohorts ----------------------------------------------------------------------

HIST_SQL = f"""{HISTORY_CTES_SQL},
hist AS (SELECT *, CAST((year(purchase_date) - year(cohort_month)) * 12
                        + (month(purchase_date) - month(cohort_month)) AS INTEGER) AS month_offset
         FROM history WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL)"""

COHORT_RETENTION_RATE_SQL = f"""WITH {HIST_SQL},
active AS (SELECT cohort_month, month_offset, count(DISTINCT customer_unique_id) AS active_customers
           FROM hist GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM hist GROUP BY 1)
SELECT a.cohort_month, a.month_offset, a.active_customers, s.cohort_size,
       a.active_customers / s.cohort_size AS retention_rate
FROM active a JOIN sizes s USING (cohort_month)"""

REPEAT_ORDER_DISTRIBUTION_SQL = f"""WITH {HIST_SQL},
per AS (SELECT customer_unique_id, count(*) AS order_count FROM hist GROUP BY 1)
SELECT order_count, count(*) AS customers FROM per GROUP BY 1"""

PERSON_CHURN_SQL = f"""{HIST_SQL},
ref AS (SELECT max(purchase_date) AS as_of FROM hist),
per AS (SELECT customer_unique_id, cohort_month, max(purchase_date) AS last_date
        FROM hist, ref WHERE purchase_date <= as_of GROUP BY 1, 2),
churn AS (SELECT per.*, (as_of - last_date) > 180 AS churned FROM per, ref)"""

CUSTOMER_CHURN_SQL = f"""WITH {PERSON_CHURN_SQL}
SELECT cohort_month, count(*) AS customers, sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
       sum(CASE WHEN churned THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM churn GROUP BY 1"""

COHORT_RETENTION_PIVOT_SQL = f"""WITH {HIST_SQL},
active AS (SELECT cohort_month, month_offset, count(DISTINCT customer_unique_id) AS active_customers
           FROM hist GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM hist GROUP BY 1),
latest AS (SELECT CAST(date_trunc('month', max(purchase_date)) AS DATE) AS lm FROM hist),
grid AS (SELECT s.cohort_month, s.cohort_size, k.k FROM sizes s, range(13) k(k)),
cells AS (SELECT g.cohort_month, g.cohort_size, g.k,
            CASE WHEN a.active_customers IS NOT NULL THEN a.active_customers / g.cohort_size
                 WHEN g.cohort_month + to_months(CAST(g.k AS INTEGER)) <= latest.lm THEN 0.0 END AS rate
          FROM grid g CROSS JOIN latest
          LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.month_offset = g.k)
SELECT cohort_month, cohort_size,
  {", ".join(f"max(CASE WHEN k = {k} THEN rate END) AS m{k}" for k in range(13))}
FROM cells GROUP BY 1, 2"""

ORDER_REVENUE_CTE_SQL = """order_rev AS (SELECT order_id, sum(payment_value) AS order_revenue, count(*) AS payment_rows
                    FROM staged_payments WHERE order_id IS NOT NULL GROUP BY 1)"""

COHORT_REVENUE_MATRIX_SQL = f"""WITH {HIST_SQL}, {ORDER_REVENUE_CTE_SQL}
SELECT cohort_month, month_offset, count(*) AS orders, sum(coalesce(r.order_revenue, 0)) AS revenue
FROM hist h LEFT JOIN order_rev r USING (order_id) GROUP BY 1, 2"""

COHORT_LTV_CURVE_SQL = f"""WITH {HIST_SQL}, {ORDER_REVENUE_CTE_SQL},
m AS (SELECT cohort_month, month_offset, sum(coalesce(r.order_revenue, 0)) AS revenue
      FROM hist h LEFT JOIN order_rev r USING (order_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM hist GROUP BY 1),
spans AS (SELECT cohort_month, max(month_offset) AS last FROM m GROUP BY 1),
grid AS (SELECT cohort_month, CAST(k AS INTEGER) AS month_offset FROM spans, range(0, last + 1) t(k)),
f AS (SELECT g.cohort_month, g.month_offset, coalesce(m.revenue, 0) AS revenue
      FROM grid g LEFT JOIN m USING (cohort_month, month_offset))
SELECT f.cohort_month, f.month_offset,
       sum(revenue) OVER (PARTITION BY f.cohort_month ORDER BY f.month_offset) AS cumulative_revenue,
       CAST(sum(revenue) OVER (PARTITION BY f.cohort_month ORDER BY f.month_offset) AS DOUBLE) / s.cohort_size
         AS revenue_per_customer
FROM f JOIN sizes s USING (cohort_month)"""

RETENTION_BY_FIRST_PAYMENT_TYPE_SQL = f"""WITH {HIST_SQL},
firsts AS (SELECT customer_unique_id, order_id FROM (
             SELECT customer_unique_id, order_id,
                    row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_seq_num) AS r FROM hist) WHERE r = 1),
ptype AS (SELECT order_id, payment_type FROM (
            SELECT order_id, payment_type, row_number() OVER (PARTITION BY order_id
              ORDER BY payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST) AS r
            FROM raw_payments WHERE order_id IS NOT NULL) WHERE r = 1),
grp AS (SELECT f.customer_unique_id, coalesce(p.payment_type, 'none') AS first_payment_type
        FROM firsts f LEFT JOIN ptype p USING (order_id)),
active AS (SELECT g.first_payment_type, h.month_offset, count(DISTINCT h.customer_unique_id) AS active_customers
           FROM hist h JOIN grp g USING (customer_unique_id) GROUP BY 1, 2),
sizes AS (SELECT first_payment_type, count(*) AS group_size FROM grp GROUP BY 1)
SELECT a.first_payment_type, a.month_offset, a.active_customers, s.group_size,
       a.active_customers / s.group_size AS retention_rate
FROM active a JOIN sizes s USING (first_payment_type)"""

SECOND_ORDER_CONVERSION_SQL = f"""WITH {HIST_SQL},
ranked AS (SELECT customer_unique_id, cohort_month, purchase_date,
             row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_seq_num) AS r FROM hist),
per AS (SELECT customer_unique_id, cohort_month, max(CASE WHEN r = 1 THEN purchase_date END) AS d1,
               max(CASE WHEN r = 2 THEN purchase_date END) AS d2 FROM ranked GROUP BY 1, 2)
SELECT cohort_month, count(*) AS customers,
       sum(CASE WHEN d2 IS NOT NULL AND d2 - d1 <= 90 THEN 1 ELSE 0 END) AS converted,
       sum(CASE WHEN d2 IS NOT NULL AND d2 - d1 <= 90 THEN 1 ELSE 0 END) / count(*) AS conversion_rate
FROM per GROUP BY 1"""

DAYS_BETWEEN_ORDERS_HISTOGRAM_SQL = f"""WITH {HISTORY_CTES_SQL},
b(bucket, bucket_order, lo, hi) AS (VALUES ('0', 1, 0, 0), ('1-7', 2, 1, 7), ('8-30', 3, 8, 30),
    ('31-90', 4, 31, 90), ('91-180', 5, 91, 180), ('181-365', 6, 181, 365), ('366+', 7, 366, 1000000000))
SELECT b.bucket, b.bucket_order, count(h.days_since_prev_order) AS gaps
FROM b LEFT JOIN history h ON h.days_since_prev_order BETWEEN b.lo AND b.hi GROUP BY 1, 2"""

REPEAT_PURCHASE_SHARE_MONTHLY_SQL = f"""WITH {HIST_SQL}
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, count(*) AS orders,
       sum(CASE WHEN order_seq_num > 1 THEN 1 ELSE 0 END) AS repeat_orders,
       sum(CASE WHEN order_seq_num > 1 THEN 1 ELSE 0 END) / count(*) AS repeat_share
FROM hist GROUP BY 1"""

CHURN_BY_STATE_SQL = f"""WITH {PERSON_CHURN_SQL},
firsts AS (SELECT h.customer_unique_id, upper(trim(c.customer_state)) AS customer_state FROM (
             SELECT customer_unique_id, order_id, row_number() OVER (PARTITION BY customer_unique_id
               ORDER BY order_seq_num) AS r FROM hist) h
           JOIN staged_orders o ON o.order_id = h.order_id
           LEFT JOIN staged_customers c ON c.customer_id = o.customer_id WHERE h.r = 1)
SELECT f.customer_state, count(*) AS customers, sum(CASE WHEN churned THEN 1 ELSE 0 END) AS churned,
       sum(CASE WHEN churned THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM churn JOIN firsts f USING (customer_unique_id) GROUP BY 1"""

# --- revenue -----------------------------------------------------------------------

MATCHED_CTES_SQL = f"""{STAGED_CTES_SQL},
dlv AS (SELECT * FROM staged_orders WHERE order_status = 'delivered'),
matched AS (SELECT p.*, d.customer_id, d.order_purchase_timestamp FROM raw_payments p JOIN dlv d USING (order_id)),
accounts AS (SELECT customer_id, customer_unique_id, customer_city,
                    upper(trim(customer_state)) AS customer_state FROM staged_customers),
order_vals AS (SELECT order_id, customer_id, order_purchase_timestamp, sum(payment_value) AS order_revenue
               FROM matched GROUP BY 1, 2, 3)"""

CITY_KEY_SQL = "trim(regexp_replace(lower(strip_accents({c})), '\\s+', ' ', 'g'))"

MONTHLY_REVENUE_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS order_month,
       sum(payment_value) AS monthly_revenue FROM matched GROUP BY 1"""

REVENUE_BY_PAYMENT_TYPE_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_value) AS revenue
FROM matched GROUP BY 1"""

REVENUE_BY_STATE_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT a.customer_state, count(DISTINCT m.order_id) AS orders, sum(m.payment_value) AS revenue
FROM matched m JOIN accounts a USING (customer_id) GROUP BY 1"""

TOP_CITIES_BY_REVENUE_SQL = f"""WITH {MATCHED_CTES_SQL},
c AS (SELECT {CITY_KEY_SQL.format(c="a.customer_city")} AS city_key, sum(m.payment_value) AS revenue,
             count(DISTINCT m.order_id) AS orders
      FROM matched m JOIN accounts a USING (customer_id) WHERE a.customer_city IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, city_key) AS INTEGER) AS rank, city_key, revenue, orders
FROM c WHERE city_key <> '' ORDER BY rank LIMIT 20"""

DAILY_CTE_SQL = """daily AS (SELECT CAST(order_purchase_timestamp AS DATE) AS order_date,
                           sum(payment_value) AS daily_revenue FROM matched
                    WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)"""

RUNNING_REVENUE_TOTAL_SQL = f"""WITH {MATCHED_CTES_SQL}, {DAILY_CTE_SQL}
SELECT order_date, daily_revenue, sum(coalesce(daily_revenue, 0)) OVER (ORDER BY order_date) AS cumulative_revenue
FROM daily"""

REVENUE_MOVING_AVERAGE_7D_SQL = f"""WITH {MATCHED_CTES_SQL}, {DAILY_CTE_SQL},
daily_span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM daily),
cal AS (SELECT CAST(d AS DATE) AS order_date FROM daily_span,
          generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
filled AS (SELECT cal.order_date, coalesce(daily.daily_revenue, 0) AS rev FROM cal LEFT JOIN daily USING (order_date))
SELECT order_date, sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d,
       CAST(sum(rev) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM filled"""

AVERAGE_ORDER_VALUE_DAILY_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(*) AS orders, sum(order_revenue) AS revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM order_vals WHERE order_revenue IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1"""

TOP_REVENUE_DAYS_PER_MONTH_SQL = f"""WITH {MATCHED_CTES_SQL}, {DAILY_CTE_SQL},
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_date, daily_revenue,
        CAST(rank() OVER (PARTITION BY date_trunc('month', order_date) ORDER BY daily_revenue DESC) AS INTEGER) AS rank
      FROM daily WHERE daily_revenue IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""

YEAR_OVER_YEAR_MONTHLY_REVENUE_SQL = f"""WITH {MATCHED_CTES_SQL},
mr AS (SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS order_month,
              sum(payment_value) AS monthly_revenue FROM matched WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT a.order_month, a.monthly_revenue, b.monthly_revenue AS prev_year_revenue,
       CASE WHEN b.monthly_revenue <> 0 THEN CAST(a.monthly_revenue AS DOUBLE) / CAST(b.monthly_revenue AS DOUBLE) - 1 END AS growth
FROM mr a LEFT JOIN mr b ON b.order_month = a.order_month - INTERVAL 12 MONTH"""

REVENUE_ROLLUP_STATE_CITY_SQL = f"""WITH {MATCHED_CTES_SQL},
x AS (SELECT a.customer_state, CASE WHEN {CITY_KEY_SQL.format(c="a.customer_city")} <> ''
             THEN {CITY_KEY_SQL.format(c="a.customer_city")} END AS city_key, m.order_id, m.payment_value
      FROM matched m JOIN accounts a USING (customer_id))
SELECT CASE grouping(customer_state, city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, city_key, sum(payment_value) AS revenue, count(DISTINCT order_id) AS orders
FROM x GROUP BY ROLLUP (customer_state, city_key)"""

REVENUE_CUBE_TYPE_STATE_SQL = f"""WITH {MATCHED_CTES_SQL}
SELECT m.payment_type, a.customer_state, grouping(m.payment_type) = 1 AS grouped_type,
       grouping(a.customer_state) = 1 AS grouped_state, sum(m.payment_value) AS revenue, count(*) AS payments
FROM matched m JOIN accounts a USING (customer_id) GROUP BY CUBE (m.payment_type, a.customer_state)"""

ORDER_VALUE_PERCENTILES_MONTHLY_SQL = f"""WITH {MATCHED_CTES_SQL},
v AS (SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS order_month,
             order_revenue AS value FROM order_vals
      WHERE order_revenue IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
r AS (SELECT order_month, value, row_number() OVER (PARTITION BY order_month ORDER BY value) AS rn,
             count(*) OVER (PARTITION BY order_month) AS n FROM v)
SELECT order_month, max(n) AS orders, max(CASE WHEN rn = (n + 1) // 2 THEN value END) AS p50,
       max(CASE WHEN rn = (9 * n + 9) // 10 THEN value END) AS p90
FROM r GROUP BY 1"""

# --- per person --------------------------------------------------------------------

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {MATCHED_CTES_SQL},
p AS (SELECT a.customer_unique_id, count(DISTINCT m.order_id) AS orders, sum(m.payment_value) AS spend
      FROM matched m JOIN accounts a USING (customer_id) WHERE a.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, orders, spend FROM p ORDER BY rank LIMIT 100"""

CLV_CTE_SQL = f"""{HIST_SQL}, {ORDER_REVENUE_CTE_SQL},
clv AS (SELECT customer_unique_id, min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
               count(*) AS delivered_orders, coalesce(sum(coalesce(r.order_revenue, 0)), 0) AS revenue,
               CASE WHEN count(*) > 1 THEN CAST(max(purchase_date) - min(purchase_date) AS DOUBLE) / (count(*) - 1) END
                 AS avg_days_between
        FROM hist h LEFT JOIN order_rev r USING (order_id) GROUP BY 1)"""

CUSTOMER_LIFETIME_VALUE_SQL = f"WITH {CLV_CTE_SQL} SELECT * FROM clv"

RFM_SCORES_SQL = f"""WITH {CLV_CTE_SQL},
b AS (SELECT customer_unique_id, CAST((SELECT max(last_purchase_date) FROM clv) - last_purchase_date AS INTEGER) AS recency_days,
             delivered_orders AS frequency, revenue AS monetary FROM clv),
n AS (SELECT count(*) AS n FROM b)
SELECT customer_unique_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM b, n"""

ORDER_HISTORY_WITH_REVENUE_SQL = f"""WITH {HISTORY_CTES_SQL}, {ORDER_REVENUE_CTE_SQL}
SELECT h.cohort_month, h.customer_unique_id, h.days_since_prev_order, h.order_id, h.order_seq_num,
       h.prev_purchase_date, h.purchase_date, r.order_revenue,
       sum(coalesce(r.order_revenue, 0)) OVER (PARTITION BY h.customer_unique_id ORDER BY h.order_seq_num) AS cumulative_revenue
FROM history h LEFT JOIN order_rev r USING (order_id)"""

PURCHASE_EPISODES_SQL = f"""WITH {HISTORY_CTES_SQL},
o AS (SELECT customer_unique_id, order_id, order_purchase_timestamp AS ts FROM history
      WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS prev FROM o),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS ep FROM l)
SELECT customer_unique_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS orders FROM s GROUP BY customer_unique_id, ep"""

MULTI_ACCOUNT_PERSONS_SQL = f"""WITH {STAGED_CTES_SQL},
acc AS (SELECT DISTINCT customer_unique_id, customer_id FROM raw_customers WHERE customer_unique_id IS NOT NULL),
multi AS (SELECT customer_unique_id FROM acc GROUP BY 1 HAVING count(*) >= 2)
SELECT a.customer_unique_id, count(DISTINCT a.customer_id) AS accounts, count(o.order_id) AS orders,
       count(CASE WHEN o.order_status = 'delivered' THEN 1 END) AS delivered_orders
FROM acc a JOIN multi USING (customer_unique_id) LEFT JOIN raw_orders o ON o.customer_id = a.customer_id GROUP BY 1"""

# --- fulfilment -------------------------------------------------------------------

MILESTONES_CTE_SQL = f"""{STAGED_CTES_SQL},
ms AS (SELECT *, {parse_ts('order_purchase_timestamp')} AS pts, {parse_ts('order_delivered_customer_date')} AS dts,
              {parse_ts('order_estimated_delivery_date')} AS ets, {parse_ts('order_approved_at')} AS ats
       FROM raw_orders WHERE order_status IS NOT NULL)"""

DELIVERY_TIME_MONTHLY_SQL = f"""WITH {MILESTONES_CTE_SQL}
SELECT CAST(date_trunc('month', CAST(pts AS DATE)) AS DATE) AS purchase_month, count(*) AS orders,
       avg(date_diff('microsecond', pts, dts) / 86400e6) AS avg_days, max(date_diff('microsecond', pts, dts) / 86400e6) AS max_days
FROM ms WHERE order_status = 'delivered' AND pts IS NOT NULL AND dts IS NOT NULL GROUP BY 1"""

LATE_DELIVERY_RATE_SQL = f"""WITH {MILESTONES_CTE_SQL}
SELECT CAST(date_trunc('month', CAST(pts AS DATE)) AS DATE) AS purchase_month, count(*) AS orders,
       sum(CASE WHEN CAST(dts AS DATE) > CAST(ets AS DATE) THEN 1 ELSE 0 END) AS late_orders,
       sum(CASE WHEN CAST(dts AS DATE) > CAST(ets AS DATE) THEN 1 ELSE 0 END) / count(*) AS late_rate
FROM ms WHERE order_status = 'delivered' AND pts IS NOT NULL AND dts IS NOT NULL AND ets IS NOT NULL GROUP BY 1"""

LATE_DELIVERY_BY_STATE_SQL = f"""WITH {MILESTONES_CTE_SQL}
SELECT upper(trim(c.customer_state)) AS customer_state, count(*) AS orders,
       sum(CASE WHEN CAST(dts AS DATE) > CAST(ets AS DATE) THEN 1 ELSE 0 END) AS late_orders,
       sum(CASE WHEN CAST(dts AS DATE) > CAST(ets AS DATE) THEN 1 ELSE 0 END) / count(*) AS late_rate
FROM ms JOIN staged_customers c ON c.customer_id = ms.customer_id
WHERE order_status = 'delivered' AND pts IS NOT NULL AND dts IS NOT NULL AND ets IS NOT NULL GROUP BY 1"""

APPROVAL_LAG_DAILY_SQL = f"""WITH {MILESTONES_CTE_SQL}
SELECT CAST(pts AS DATE) AS purchase_date, count(*) AS orders,
       avg(date_diff('microsecond', pts, ats) / 3600e6) AS avg_hours, max(date_diff('microsecond', pts, ats) / 3600e6) AS max_hours
FROM ms WHERE pts IS NOT NULL AND ats IS NOT NULL GROUP BY 1"""

FULFILLMENT_FUNNEL_SQL = f"""WITH {MILESTONES_CTE_SQL}
SELECT CAST(date_trunc('month', CAST(pts AS DATE)) AS DATE) AS purchase_month, count(*) AS orders,
       count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS handed_to_carrier,
       count(order_delivered_customer_date) AS delivered_to_customer,
       sum(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END) AS status_delivered
FROM ms GROUP BY 1"""

ORDER_STATUS_MONTHLY_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS purchase_month, order_status,
       count(*) AS orders FROM staged_orders GROUP BY 1, 2"""

ORDERS_BY_WEEKDAY_HOUR_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday, CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders FROM staged_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""

INSTALLMENTS_DISTRIBUTION_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT payment_installments, count(*) AS payments, sum(payment_value) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(payment_value) AS avg_value
FROM raw_payments WHERE payment_type = 'credit_card' GROUP BY 1"""

# --- data quality -----------------------------------------------------------------

NORMALIZE_MISSING_TOKENS_SQL = RAW_ORDERS_SQL

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT 'buyer_accounts' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM raw_customers
GROUP BY 2 HAVING customer_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'purchase_orders', order_id, count(*) FROM raw_orders GROUP BY 2 HAVING order_id IS NULL OR count(*) > 1"""

INVALID_PURCHASE_TIMESTAMPS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT order_id, order_status, order_purchase_timestamp, order_status IS NOT NULL AS blocks_staging
FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL AND {parse_ts('order_purchase_timestamp')} IS NULL"""

_LIMITS = {
    "buyer_accounts": ("raw_customers", "customer_id", {"customer_id": 50, "customer_unique_id": 50,
                                                        "customer_city": 100, "customer_state": 10}),
    "purchase_orders": ("raw_orders", "order_id", {"order_id": 50, "customer_id": 50, "order_status": 30,
                                                   "order_purchase_timestamp": 30, "order_approved_at": 30,
                                                   "order_delivered_carrier_date": 30,
                                                   "order_delivered_customer_date": 30,
                                                   "order_estimated_delivery_date": 30}),
    "order_payments": ("raw_payments", "order_id", {"order_id": 50, "payment_type": 30}),
}

LENGTH_VIOLATIONS_SQL = f"""WITH {STAGED_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {key} AS row_key, CAST(length(rtrim({c})) AS INTEGER) AS length "
    f"FROM {src} WHERE length(rtrim({c})) > {n}"
    for t, (src, key, cols) in _LIMITS.items() for c, n in cols.items())


def _too_long(table: str) -> str:
    src, _, cols = _LIMITS[table]
    cond = " OR ".join(f"coalesce(length(rtrim({c})) > {n}, false)" for c, n in cols.items())
    return f"SELECT '{table}' AS table_name, 'too_long' AS rule, count(*) AS violations FROM {src} WHERE {cond}"


RAW_QUALITY_REPORT_SQL = f"""WITH {STAGED_CTES_SQL},
ck AS (SELECT customer_id, count(*) AS n FROM raw_customers GROUP BY 1),
ok AS (SELECT order_id, count(*) AS n FROM raw_orders GROUP BY 1)
SELECT 'buyer_accounts' AS table_name, 'key_missing' AS rule, coalesce(sum(CASE WHEN customer_id IS NULL THEN n END), 0) AS violations FROM ck
UNION ALL SELECT 'buyer_accounts', 'key_repeated', coalesce(sum(CASE WHEN customer_id IS NOT NULL AND n > 1 THEN n END), 0) FROM ck
UNION ALL {_too_long('buyer_accounts')}
UNION ALL SELECT 'purchase_orders', 'key_missing', coalesce(sum(CASE WHEN order_id IS NULL THEN n END), 0) FROM ok
UNION ALL SELECT 'purchase_orders', 'key_repeated', coalesce(sum(CASE WHEN order_id IS NOT NULL AND n > 1 THEN n END), 0) FROM ok
UNION ALL {_too_long('purchase_orders')}
UNION ALL SELECT 'purchase_orders', 'bad_purchase_time', count(*) FROM raw_orders
  WHERE order_status IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND {parse_ts('order_purchase_timestamp')} IS NULL
UNION ALL SELECT 'purchase_orders', 'unknown_account', count(*) FROM raw_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
UNION ALL {_too_long('order_payments')}
UNION ALL SELECT 'order_payments', 'unknown_order', count(*) FROM raw_payments p
  WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id)"""

_PROFILE_COLUMNS = {
    "buyer_accounts": ("raw_customers", ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                         "customer_city", "customer_state"]),
    "purchase_orders": ("raw_orders", ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                       "order_approved_at", "order_delivered_carrier_date",
                                       "order_delivered_customer_date", "order_estimated_delivery_date"]),
    "order_payments": ("raw_payments", ["order_id", "payment_sequential", "payment_type", "payment_installments",
                                        "payment_value"]),
}

COLUMN_PROFILE_SQL = f"""WITH {STAGED_CTES_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS missing, "
    f"count(DISTINCT {c}) AS distinct_values FROM {src}"
    for t, (src, cols) in _PROFILE_COLUMNS.items() for c in cols)

CITY_NAME_NORMALIZATION_SQL = f"""WITH {STAGED_CTES_SQL},
k AS (SELECT customer_city, {CITY_KEY_SQL.format(c="customer_city")} AS city_key FROM raw_customers
      WHERE customer_city IS NOT NULL)
SELECT city_key, count(DISTINCT customer_city) AS spellings, count(*) AS accounts FROM k WHERE city_key <> '' GROUP BY 1"""

ORPHAN_PAYMENTS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT * FROM raw_payments p WHERE p.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id)"""

ORDERS_WITHOUT_PAYMENTS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT order_id, customer_id, order_purchase_timestamp FROM raw_orders o WHERE order_status = 'delivered'
  AND NOT EXISTS (SELECT 1 FROM raw_payments p WHERE p.order_id = o.order_id)"""

ORDERS_UNKNOWN_CUSTOMER_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT order_id, customer_id, order_status FROM raw_orders o WHERE customer_id IS NULL
  OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"""

ACCOUNTS_WITHOUT_ORDERS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT customer_id, customer_unique_id, customer_state FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.customer_id = c.customer_id)"""

DUPLICATE_PAYMENT_ROWS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, count(*) AS copies
FROM raw_payments GROUP BY ALL HAVING count(*) >= 2"""

MIXED_PAYMENT_ORDERS_SQL = f"""WITH {STAGED_CTES_SQL}
SELECT order_id, list_sort(list(DISTINCT payment_type) FILTER (WHERE payment_type IS NOT NULL)) AS payment_types,
       count(*) AS payment_rows, sum(payment_value) AS total_value
FROM raw_payments WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT payment_type) >= 2"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {STAGED_CTES_SQL},
judged AS (SELECT p.payment_value, CASE WHEN p.order_id IS NULL THEN 'no_order_id'
    WHEN NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = p.order_id) THEN 'unknown_order'
    WHEN NOT EXISTS (SELECT 1 FROM staged_orders o WHERE o.order_id = p.order_id) THEN 'no_status'
    WHEN NOT EXISTS (SELECT 1 FROM staged_orders o WHERE o.order_id = p.order_id AND o.order_status = 'delivered')
      THEN 'not_delivered' ELSE 'in_revenue' END AS outcome FROM raw_payments p)
SELECT n.outcome, count(j.outcome) AS payment_rows, coalesce(sum(j.payment_value), 0) AS total_value
FROM (VALUES ('no_order_id'), ('unknown_order'), ('no_status'), ('not_delivered'), ('in_revenue')) n(outcome)
LEFT JOIN judged j ON j.outcome = n.outcome GROUP BY 1"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""WITH {STAGED_CTES_SQL},
paid AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month, coalesce(p.payment_value, 0) AS v,
    coalesce((SELECT min(a.received_date) FROM order_arrivals a WHERE a.order_id = o.order_id)
             <= last_day(o.order_purchase_timestamp), false) AS in_time
  FROM staged_orders o JOIN staged_payments p ON o.order_id = p.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL)
SELECT order_month, coalesce(sum(v) FILTER (in_time), 0) AS first_revenue, coalesce(sum(v) FILTER (NOT in_time), 0) AS late_revenue,
  sum(v) AS final_revenue, coalesce(sum(v) FILTER (NOT in_time), 0)::DOUBLE / nullif(sum(v), 0)::DOUBLE AS late_share
FROM paid GROUP BY 1"""

# Every day is compared with every order, which states the result as it is defined.
OPEN_ORDERS_DAILY_SQL = f"""WITH {STAGED_CTES_SQL},
orders AS (SELECT order_status, CAST({parse_ts('order_purchase_timestamp')} AS DATE) AS bought,
    CAST({parse_ts('order_approved_at')} AS DATE) AS approved, CAST({parse_ts('order_delivered_carrier_date')} AS DATE) AS handed,
    CAST({parse_ts('order_delivered_customer_date')} AS DATE) AS delivered
  FROM raw_orders WHERE order_status NOT IN ('canceled', 'unavailable')),
kept AS (SELECT * FROM orders WHERE bought IS NOT NULL AND (order_status <> 'delivered' OR delivered IS NOT NULL)),
days AS (SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day FROM kept),
waiting AS (SELECT day, CASE WHEN handed <= day THEN 't' WHEN approved <= day THEN 'h' ELSE 'a' END AS step
  FROM days JOIN kept ON bought <= day AND (delivered IS NULL OR delivered > day))
SELECT d.day, count(*) FILTER (step = 'a') AS awaiting_approval, count(*) FILTER (step = 'h') AS awaiting_handover,
  count(*) FILTER (step = 't') AS in_transit, count(step) AS open_orders FROM days d LEFT JOIN waiting w ON w.day = d.day GROUP BY 1"""

OPEN_ORDERS_AT_PURCHASE_SQL = f"""WITH {STAGED_CTES_SQL},
orders AS (SELECT order_id, customer_id, order_status, {parse_ts('order_purchase_timestamp')} AS purchased_at,
    {parse_ts('order_delivered_customer_date')} AS delivered_at
  FROM raw_orders WHERE order_status NOT IN ('canceled', 'unavailable')),
kept AS (SELECT * FROM orders WHERE customer_id IS NOT NULL AND purchased_at IS NOT NULL
  AND (order_status <> 'delivered' OR delivered_at IS NOT NULL))
SELECT a.order_id, a.customer_id, a.purchased_at, count(b.order_id) AS earlier_open
FROM kept a LEFT JOIN kept b ON b.customer_id = a.customer_id AND b.purchased_at < a.purchased_at
  AND (b.delivered_at IS NULL OR b.delivered_at > a.purchased_at)
GROUP BY ALL"""

# --- table-writing jobs: reports of rows per table ------------------------------------

_RAW_COUNTS = f"""SELECT 'raw' AS layer, 'raw.customers' AS table_name, 'loaded' AS status, count(*) AS row_count FROM buyer_accounts
UNION ALL SELECT 'raw', 'raw.orders', 'loaded', count(*) FROM purchase_orders
UNION ALL SELECT 'raw', 'raw.payments', 'loaded', count(*) FROM order_payments"""

_STAGING_COUNTS = f"""SELECT 'staging' AS layer, 'staging.customers' AS table_name, 'built' AS status, count(*) AS row_count FROM staged_customers
UNION ALL SELECT 'staging', 'staging.orders', 'built', count(*) FROM staged_orders
UNION ALL SELECT 'staging', 'staging.payments', 'built', count(*) FROM staged_payments"""

LOAD_RAW_TABLES_SQL = f"SELECT table_name, status, row_count FROM ({_RAW_COUNTS})"
REFRESH_STAGING_SQL = f"WITH {STAGED_CTES_SQL} SELECT table_name, row_count FROM ({_STAGING_COUNTS})"
BUILD_MARTS_SQL = f"""WITH {HISTORY_CTES_SQL},
dr AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date FROM staged_orders o
       JOIN staged_payments p ON o.order_id = p.order_id WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT 'marts.daily_revenue' AS table_name, (SELECT count(*) FROM dr) AS row_count
UNION ALL SELECT 'marts.customer_retention', (SELECT count(*) FROM history)"""
FULL_REFRESH_SQL = f"""WITH {HISTORY_CTES_SQL},
dr AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date FROM staged_orders o
       JOIN staged_payments p ON o.order_id = p.order_id WHERE o.order_status = 'delivered' GROUP BY 1)
{_RAW_COUNTS}
UNION ALL {_STAGING_COUNTS}
UNION ALL SELECT 'marts', 'marts.daily_revenue', 'built', (SELECT count(*) FROM dr)
UNION ALL SELECT 'marts', 'marts.customer_retention', 'built', (SELECT count(*) FROM history)"""


#: Events without a missing time, user or type; rows equal in all four columns are one event.
USER_EVENTS_SQL = """SELECT DISTINCT event_id, ts, user_id, event_type FROM events
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL"""

#: Of the purchases after a click and before the next one, the first may be a conversion.
CLICK_TO_PURCHASE_SQL = f"""WITH e AS ({USER_EVENTS_SQL}),
moments AS (SELECT user_id, ts, count(*) FILTER (event_type = 'click') AS clicks, count(*) FILTER (event_type = 'purchase') AS purchases
  FROM e GROUP BY ALL),
seen AS (SELECT *, max(ts) FILTER (clicks > 0) OVER w AS click, max(ts) FILTER (purchases > 0) OVER w AS bought
  FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases,
  count(*) FILTER (purchases > 0 AND click >= ts - INTERVAL 1 HOUR AND (bought IS NULL OR click >= bought)) AS conversions
FROM seen GROUP BY user_id HAVING sum(clicks + purchases) > 0"""

ERRORS_WITH_LAST_ACTION_SQL = f"""WITH e AS ({USER_EVENTS_SQL}),
ranked AS (SELECT x.event_id, x.user_id, x.ts, a.event_id AS last_event_id, a.event_type AS last_event_type, a.ts AS last_ts,
    row_number() OVER (PARTITION BY x.event_id, x.user_id, x.ts ORDER BY a.ts DESC NULLS LAST, a.event_id DESC, a.event_type DESC) AS place
  FROM e x LEFT JOIN e a ON a.user_id = x.user_id AND a.ts < x.ts AND a.event_type <> 'error' WHERE x.event_type = 'error')
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1"""

ACCOUNT_HISTORY_SQL = """WITH c AS (SELECT *, CASE WHEN coalesce(closed, false) THEN NULL
    ELSE struct_pack(zip := customer_zip_code_prefix, city := customer_city, state := customer_state) END AS address
  FROM account_changes QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1),
b AS (SELECT * FROM c QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY changed_at)),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to FROM b)
SELECT customer_id, changed_at AS valid_from, valid_to, customer_zip_code_prefix, customer_city, customer_state
FROM v WHERE address IS NOT NULL"""

ORDER_EVENT_FIELDS_SQL = """WITH valid AS (SELECT row_number() OVER () AS id, * FROM order_events WHERE json_valid(details)),
nodes AS (SELECT DISTINCT v.id, v.event_type, v.received_at, substr(t.fullkey, 3) AS path,
    CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
  FROM valid v, json_tree(v.details) t WHERE t.fullkey <> '$' AND t.fullkey NOT LIKE '%[%')
SELECT event_type, path, value_type, count(*) AS messages, min(received_at) AS first_received, max(received_at) AS last_received
FROM nodes GROUP BY event_type, path, value_type"""

STATEMENTS = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and name[:-4].lower() in {
        "stage_customers", "stage_orders", "stage_payments", "daily_revenue", "customer_retention",
        "cohort_retention_rate", "repeat_order_distribution", "customer_churn", "cohort_retention_pivot",
        "cohort_revenue_matrix", "cohort_ltv_curve", "retention_by_first_payment_type", "second_order_conversion",
        "days_between_orders_histogram", "repeat_purchase_share_monthly", "churn_by_state", "monthly_revenue",
        "revenue_by_payment_type", "revenue_by_state", "top_cities_by_revenue", "running_revenue_total",
        "revenue_moving_average_7d", "average_order_value_daily", "top_revenue_days_per_month",
        "year_over_year_monthly_revenue", "revenue_rollup_state_city", "revenue_cube_type_state",
        "order_value_percentiles_monthly", "top_customers_by_spend", "customer_lifetime_value", "rfm_scores",
        "order_history_with_revenue", "purchase_episodes", "multi_account_persons", "delivery_time_monthly",
        "late_delivery_rate", "late_delivery_by_state", "approval_lag_daily", "fulfillment_funnel", "order_status_monthly",
        "orders_by_weekday_hour", "installments_distribution", "normalize_missing_tokens",
        "primary_key_violations", "invalid_purchase_timestamps", "length_violations", "raw_quality_report",
        "column_profile", "city_name_normalization", "orphan_payments", "orders_without_payments",
        "orders_unknown_customer", "accounts_without_orders", "duplicate_payment_rows", "mixed_payment_orders",
        "payment_reconciliation", "monthly_revenue_restatement", "open_orders_daily",
        "open_orders_at_purchase", "account_history", "order_event_fields", "click_to_purchase", "errors_with_last_action",
        "load_raw_tables", "refresh_staging", "build_marts", "full_refresh"}
}
STATEMENTS = {name[:-4]: sql for name, sql in STATEMENTS.items()}
