"""DuckDB reference queries for `conversions`, run against views named after the tables.

Attribution uses a plain range join, independent of the library's window-based implementation.
"""

from aislerank.queries.cohorts_sql import COHORT_EVENTS
from aislerank.queries.logs_sql import OLD_AND_NEW_EVENTS, PLAUSIBLE_EVENTS
from aislerank.queries.products_sql import COHORT_PRODUCT_SCORES, PRODUCT_SCORES

_ATTRIBUTED_CLICKS_TEMPLATE = """
WITH firsts AS (
    SELECT * FROM ({events})
    QUALIFY row_number() OVER (PARTITION BY log_kind, {subject}, product_id, dt ORDER BY seq) = 1
)
SELECT {subject}, product_id, c.dt AS dt_click, min(p.dt) AS dt_purchase,
       c.measure AS measure_click, arg_min(p.measure, p.dt) AS measure_purchase
FROM firsts c JOIN firsts p USING ({subject}, product_id)
WHERE c.log_kind = 'click' AND p.log_kind = 'purchase' AND c.dt <= p.dt
GROUP BY {subject}, product_id, c.dt, c.measure
"""

_CONVERSIONS_TEMPLATE = f"""
SELECT {{subject}}, product_id, dt_purchase, sum(measure_click)::BIGINT AS measure_click,
       measure_purchase
FROM ({_ATTRIBUTED_CLICKS_TEMPLATE}) GROUP BY {{subject}}, product_id, dt_purchase, measure_purchase
"""

ATTRIBUTED_CLICKS = _ATTRIBUTED_CLICKS_TEMPLATE.format(
    events=PLAUSIBLE_EVENTS, subject="user_id"
)

CONVERSIONS = _CONVERSIONS_TEMPLATE.format(events=PLAUSIBLE_EVENTS, subject="user_id")

COHORT_CONVERSIONS = _CONVERSIONS_TEMPLATE.format(
    events=COHORT_EVENTS, subject="cohort"
)

OLD_AND_NEW_CONVERSIONS = _CONVERSIONS_TEMPLATE.format(
    events=OLD_AND_NEW_EVENTS, subject="user_id"
)

CONVERSION_FUNNEL = f"""
WITH audiences AS (
    SELECT product_id, count(DISTINCT user_id) FILTER (log_kind = 'click') AS clickers,
           count(DISTINCT user_id) FILTER (log_kind = 'purchase') AS buyers
    FROM ({PLAUSIBLE_EVENTS})
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL
    GROUP BY product_id
), converting AS (
    SELECT product_id, count(DISTINCT user_id) AS users FROM ({CONVERSIONS}) GROUP BY product_id
)
SELECT product_id, clickers, buyers, coalesce(users, 0) AS converters,
       buyers - converters AS unattributed_buyers,
       converters / nullif(clickers, 0) AS conversion_rate
FROM audiences LEFT JOIN converting USING (product_id)
"""

CONVERSION_LAG = f"""
SELECT lag_days, count(*) AS attributed_clicks, sum(measure_click)::BIGINT AS measure_click,
       count(*) FILTER (nth = 1) AS first_clicks, max(share) AS cumulative_share
FROM (SELECT measure_click, (dt_purchase - dt_click)::INTEGER AS lag_days,
             cume_dist() OVER (ORDER BY dt_purchase - dt_click) AS share,
             rank() OVER (PARTITION BY user_id, product_id, dt_purchase ORDER BY dt_click) AS nth
      FROM ({ATTRIBUTED_CLICKS}))
GROUP BY lag_days
"""

PRODUCT_FEATURES = f"""
SELECT product_id, product_score, count(user_id) AS conversions, count(DISTINCT user_id) AS buyers,
       coalesce(sum(measure_click), 0)::BIGINT AS measure_click,
       coalesce(sum(measure_purchase), 0)::BIGINT AS measure_purchase
FROM ({PRODUCT_SCORES}) FULL JOIN ({CONVERSIONS}) USING (product_id)
GROUP BY product_id, product_score
"""

SCORED_COHORT_CONVERSIONS = f"""
SELECT c.*, product_score
FROM ({COHORT_CONVERSIONS}) c LEFT JOIN ({COHORT_PRODUCT_SCORES}) USING (product_id)
"""
