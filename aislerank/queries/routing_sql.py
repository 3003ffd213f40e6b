"""DuckDB reference SQL for the `routing` queries, run against views named after the tables."""

from aislerank.queries.cohorts_sql import TARGETS_IN_COHORTS, USERS_IN_COHORTS
from aislerank.queries.ratings_sql import (
    COHORT_PURCHASE_RATINGS,
    COHORT_TIER_RATINGS,
    PURCHASE_RATINGS,
)

WARM_TARGETS = f"""
SELECT user_id FROM target_users INTERSECT SELECT user_id FROM ({PURCHASE_RATINGS})
"""

COLD_TARGETS = (
    f"SELECT * FROM target_users ANTI JOIN ({PURCHASE_RATINGS}) USING (user_id)"
)

COHORTS_WITHOUT_CONVERSIONS = f"""
SELECT DISTINCT cohort, age_band, gender_label
FROM ({USERS_IN_COHORTS}) ANTI JOIN ({COHORT_PURCHASE_RATINGS}) USING (cohort)
"""

TARGET_ROUTES = f"""
WITH rated AS MATERIALIZED (
    SELECT 'user' AS tier, user_id::VARCHAR AS subject, product_id FROM ({PURCHASE_RATINGS})
    UNION ALL SELECT tier, cohort, product_id FROM ({COHORT_TIER_RATINGS})
), offers AS (
    SELECT tier, subject, known - count(*) AS unseen
    FROM rated
    JOIN (SELECT tier, count(DISTINCT product_id) AS known FROM rated GROUP BY tier) USING (tier)
    GROUP BY tier, subject, known
)
SELECT user_id, age_range, gender, cohort, coalesce(u.tier, p.tier, c.tier, 'none') AS tier,
       coalesce(u.unseen, p.unseen, c.unseen, 0) AS candidate_count,
       least(candidate_count, 5)::INTEGER AS list_size
FROM (SELECT *, CASE WHEN user_id IS NOT NULL THEN cohort END AS fallback
      FROM ({TARGETS_IN_COHORTS}))
LEFT JOIN offers u ON u.tier = 'user' AND u.subject = user_id::VARCHAR
LEFT JOIN offers p ON p.tier = 'cohort_purchase' AND p.subject = fallback
LEFT JOIN offers c ON c.tier = 'cohort_click' AND c.subject = fallback
"""

CONVERTING_TARGET_COHORTS = f"""
SELECT cohort, count(*) AS target_rows
FROM ({TARGET_ROUTES}) WHERE tier = 'cohort_purchase' GROUP BY cohort
"""
