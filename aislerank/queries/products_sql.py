"""DuckDB reference queries for exact results in `products`, using views named after the tables."""

from aislerank.queries.cohorts_sql import COHORT_EVENTS
from aislerank.queries.logs_sql import CONVERTED_PAIRS, PLAUSIBLE_EVENTS

CATEGORIZED_PRODUCTS = """
SELECT product_id, category, CASE WHEN isfinite(price) THEN price END AS price
FROM products WHERE category <> ''
"""

CATEGORY_PRICE_STATS = f"""
SELECT category, count(price) AS price_count, avg(price) AS mean_price,
       stddev_samp(price) AS std_price, min(price) AS min_price,
       quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50,
       quantile_cont(price, 0.75) AS q75, max(price) AS max_price
FROM ({CATEGORIZED_PRODUCTS}) GROUP BY category
"""

# For large |x|, use asymptotic forms of 1 / ln(1 + exp(x)), accurate to double precision.
RELATIVE_PRICES = f"""
WITH means AS (
    SELECT *, avg(price) OVER (PARTITION BY category) AS mean_price FROM ({CATEGORIZED_PRODUCTS})
), scored AS (
    SELECT *, (price - mean_price) / nullif(mean_price, 0) AS x,
           CASE WHEN x > 40 THEN 1 / x
                WHEN x < -12 THEN exp(-x) + 0.5
                ELSE 1 / ln(1 + exp(x)) END AS score
    FROM means
)
SELECT product_id, category, price, mean_price,
       CASE WHEN isfinite(score) THEN score END AS relative_price
FROM scored
"""

PURCHASE_POPULARITY = """
SELECT product_id, count(user_id) AS purchase_cnt, count(*) OVER () AS tot_pur,
       count(user_id) / count(*) OVER () * 10 AS pur_rate
FROM purchase_log WHERE measure < 10 AND product_id IS NOT NULL GROUP BY product_id
"""

CLICK_POPULARITY = """
SELECT product_id, sum(measure)::BIGINT AS click_total, count(*) OVER () AS tot_click,
       sum(measure)::DOUBLE / count(*) OVER () * 1000 AS click_rate
FROM click_log WHERE measure < 100 AND product_id IS NOT NULL GROUP BY product_id
"""

RAW_POPULARITY = f"""
SELECT product_id, click_total, coalesce(p.purchase_cnt, 0) AS purchase_cnt,
       abs(coalesce(p.purchase_cnt / nullif(click_total, 0) * click_rate * pur_rate, 0))
           AS raw_popularity
FROM ({CLICK_POPULARITY}) LEFT JOIN ({PURCHASE_POPULARITY}) p USING (product_id)
"""

_SCALED_POPULARITY_TEMPLATE = """
WITH weights AS (
    SELECT product_id,
           CASE WHEN sum(measure) FILTER (log_kind = 'click') = 0 THEN 0
                ELSE pow(count({subject}) FILTER (log_kind = 'purchase'), 2) END AS weight
    FROM ({events}) WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING bool_or(log_kind = 'click')
), standardised AS (
    SELECT product_id,
           CASE WHEN min(weight) OVER () = max(weight) OVER () THEN 0
                ELSE (weight - avg(weight) OVER ()) / stddev_pop(weight) OVER () END AS z
    FROM weights
)
SELECT *, ln(greatest(1 + z, 1e-6)) AS pop_rate FROM standardised
"""

SCALED_POPULARITY = _SCALED_POPULARITY_TEMPLATE.format(
    events=PLAUSIBLE_EVENTS, subject="user_id"
)

_COHORT_POPULARITY = _SCALED_POPULARITY_TEMPLATE.format(
    events=COHORT_EVENTS, subject="cohort"
)

_PRODUCT_SCORES_TEMPLATE = f"""
SELECT product_id, avg(coalesce(r.relative_price, 0)) AS relative_price, pop_rate,
       avg(coalesce(r.relative_price, 0)) + pop_rate AS product_score
FROM ({{popularity}}) JOIN ({RELATIVE_PRICES}) r USING (product_id)
GROUP BY product_id, pop_rate
"""

PRODUCT_SCORES = _PRODUCT_SCORES_TEMPLATE.format(popularity=SCALED_POPULARITY)

COHORT_PRODUCT_SCORES = _PRODUCT_SCORES_TEMPLATE.format(popularity=_COHORT_POPULARITY)

BEST_SCORED_UNSEEN = f"""
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(product_score, 9) DESC, product_id
       )::INTEGER AS list_rank,
       product_id, product_score
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL),
                    ({PRODUCT_SCORES}))
ANTI JOIN ({CONVERTED_PAIRS}) USING (user_id, product_id)
QUALIFY list_rank <= 5
"""

BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM purchase_log
          WHERE measure < 10 AND user_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER
           AS list_rank,
       b.product_id AS partner_id, count(*) AS shared_buyers, a.buyers, b.buyers AS partner_buyers,
       count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
QUALIFY list_rank <= 5
"""
