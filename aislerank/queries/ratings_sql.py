"""DuckDB reference SQL for the `ratings` queries, run against views named after the tables."""

from aislerank.queries.cohorts_sql import COHORT_EVENTS
from aislerank.queries.conversions_sql import COHORT_CONVERSIONS, CONVERSIONS
from aislerank.queries.products_sql import COHORT_PRODUCT_SCORES, PRODUCT_SCORES

_INTERACTIONS = f"""
SELECT 'conversion' AS basis, user_id, product_id, measure_purchase AS measure FROM ({CONVERSIONS})
UNION ALL SELECT 'click', user_id, product_id, measure FROM click_log WHERE measure < 100
"""

PRODUCT_SHARES = f"""
SELECT basis, product_id, count(user_id) AS row_count,
       count(user_id) / sum(count(*)) OVER (PARTITION BY basis)::DOUBLE AS product_share
FROM ({_INTERACTIONS}) GROUP BY basis, product_id QUALIFY product_id IS NOT NULL
"""

INTERACTION_TOTALS = f"""
SELECT basis, user_id, product_id, sum(measure)::BIGINT AS total_measure
FROM ({_INTERACTIONS}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY basis, user_id, product_id
"""

_RATINGS_TEMPLATE = """
SELECT {subject}, product_id, sum({measure})::BIGINT AS total_measure, product_share,
       product_score + 1 + total_measure * product_share AS rating
FROM (SELECT *, count({subject}) OVER (PARTITION BY product_id) / count(*) OVER () AS product_share
      FROM ({rows}))
JOIN ({scores}) USING (product_id)
WHERE {subject} IS NOT NULL
GROUP BY {subject}, product_id, product_share, product_score
"""

PURCHASE_RATINGS = _RATINGS_TEMPLATE.format(
    subject="user_id",
    measure="measure_purchase",
    rows=CONVERSIONS,
    scores=PRODUCT_SCORES,
)

OWN_CLICK_RATINGS = _RATINGS_TEMPLATE.format(
    subject="user_id",
    measure="measure",
    rows="SELECT * FROM click_log WHERE measure < 100",
    scores=PRODUCT_SCORES,
)

COHORT_PURCHASE_RATINGS = _RATINGS_TEMPLATE.format(
    subject="cohort",
    measure="measure_purchase",
    rows=COHORT_CONVERSIONS,
    scores=COHORT_PRODUCT_SCORES,
)

COHORT_CLICK_RATINGS = _RATINGS_TEMPLATE.format(
    subject="cohort",
    measure="measure",
    rows=f"SELECT * FROM ({COHORT_EVENTS}) WHERE log_kind = 'click'",
    scores=COHORT_PRODUCT_SCORES,
)

COHORT_TIER_RATINGS = f"""
SELECT 'cohort_purchase' AS tier, * FROM ({COHORT_PURCHASE_RATINGS})
UNION ALL SELECT 'cohort_click', * FROM ({COHORT_CLICK_RATINGS})
"""

_CELLS_TEMPLATE = """
WITH rated AS MATERIALIZED ({ratings})
SELECT cohort, product_id, coalesce(rated.rating, 0) AS rating, rated.rating IS NOT NULL AS is_rated
FROM (SELECT * FROM (SELECT DISTINCT cohort FROM rated), (SELECT DISTINCT product_id FROM rated))
LEFT JOIN rated USING (cohort, product_id)
"""

COHORT_PURCHASE_CELLS = _CELLS_TEMPLATE.format(ratings=COHORT_PURCHASE_RATINGS)

_COHORT_CLICK_CELLS = _CELLS_TEMPLATE.format(ratings=COHORT_CLICK_RATINGS)

COHORT_CLICK_MATRIX = f"""
SELECT cohort, count(*) FILTER (is_rated) AS rated_count,
       list(rating ORDER BY product_id) AS ratings
FROM ({_COHORT_CLICK_CELLS}) GROUP BY cohort
"""

COHORT_CLICK_COLUMNS = f"""
SELECT product_id, (rank() OVER (ORDER BY product_id) - 1)::INTEGER AS position
FROM ({COHORT_CLICK_RATINGS}) GROUP BY product_id
"""

UNSEEN_CANDIDATES = f"""
SELECT 'cohort_purchase' AS tier, cohort, product_id
FROM ({COHORT_PURCHASE_CELLS}) WHERE NOT is_rated
UNION ALL
SELECT 'cohort_click', cohort, product_id FROM ({_COHORT_CLICK_CELLS}) WHERE NOT is_rated
"""
