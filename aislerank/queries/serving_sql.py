"""DuckDB reference SQL for the exact `serving` queries, scoring every pair by brute force."""

from aislerank.queries.cohorts_sql import LABEL_COLUMNS, USERS_IN_COHORTS
from aislerank.queries.logs_sql import CONVERTED_PAIRS, OLD_AND_NEW_CONVERTED_PAIRS
from aislerank.queries.ratings_sql import COHORT_TIER_RATINGS

DOT_PRODUCT = "list_dot_product(u.features, p.features)"

USER_TIER_MEAN = "(SELECT global_mean FROM model_tiers WHERE tier = 'user')"

_KNOWN_TARGETS = (
    "SELECT * FROM user_factors WHERE user_id IN (SELECT user_id FROM target_users)"
)

_TOP_UNSEEN_TEMPLATE = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY pred_score DESC, product_id)::INTEGER
           AS list_rank,
       product_id, pred_score
FROM (SELECT user_id, product_id, {{score}} AS pred_score
      FROM ({_KNOWN_TARGETS}) u, product_factors p WHERE tier = 'user')
ANTI JOIN ({{seen}}) USING (user_id, product_id)
QUALIFY list_rank <= 5
"""

TOP_UNSEEN = _TOP_UNSEEN_TEMPLATE.format(score=DOT_PRODUCT, seen=CONVERTED_PAIRS)

TOP_UNSEEN_WITH_BIASES = _TOP_UNSEEN_TEMPLATE.format(
    score=f"{USER_TIER_MEAN} + u.bias + p.bias + {DOT_PRODUCT}", seen=CONVERTED_PAIRS
)

_PERSONAL_LISTS_TEMPLATE = f"""
SELECT user_id, coalesce(ids, []) AS recommendation
FROM ({_KNOWN_TARGETS})
LEFT JOIN (SELECT user_id, list(product_id ORDER BY list_rank) AS ids
           FROM ({_TOP_UNSEEN_TEMPLATE}) GROUP BY user_id) USING (user_id)
"""

PERSONAL_LISTS = _PERSONAL_LISTS_TEMPLATE.format(
    score=DOT_PRODUCT, seen=CONVERTED_PAIRS
)

PERSONAL_LISTS_AFTER_DELIVERY = _PERSONAL_LISTS_TEMPLATE.format(
    score=DOT_PRODUCT, seen=OLD_AND_NEW_CONVERTED_PAIRS
)

COHORT_LISTS = f"""
WITH seen AS (
    SELECT * FROM ({COHORT_TIER_RATINGS})
    JOIN (SELECT DISTINCT cohort, age_band, gender_label FROM ({USERS_IN_COHORTS})) USING (cohort)
), ranked AS (
    SELECT tier, age_band, gender_label, list(product_id ORDER BY score DESC, product_id) AS ids
    FROM (SELECT tier, age_band, gender_label, product_id, {DOT_PRODUCT} AS score
          FROM cohort_factors u JOIN product_factors p USING (tier))
    ANTI JOIN seen USING (tier, age_band, gender_label, product_id)
    GROUP BY tier, age_band, gender_label
)
SELECT tier, age_band, gender_label, coalesce(ids[1:5], []) AS recommendation
FROM cohort_factors LEFT JOIN ranked USING (tier, age_band, gender_label)
"""

_LABELLED_RECOMMENDATIONS = f"""
SELECT t.*,
       CASE WHEN own.user_id IS NOT NULL THEN 'user' ELSE coalesce(shared.tier, 'none') END AS tier,
       coalesce(own.recommendation, shared.recommendation, []) AS recommendation
FROM (SELECT *, {LABEL_COLUMNS} FROM target_users) t
LEFT JOIN ({PERSONAL_LISTS}) own ON own.user_id = t.user_id
LEFT JOIN (
    SELECT * FROM ({COHORT_LISTS})
    QUALIFY tier = 'cohort_purchase' OR count(*) OVER (PARTITION BY age_band, gender_label) = 1
) shared ON t.user_id IS NOT NULL
    AND shared.age_band = t.age_band AND shared.gender_label = t.gender_label
"""

SERVED_TARGETS = (
    f"SELECT * EXCLUDE (age_band, gender_label) FROM ({_LABELLED_RECOMMENDATIONS})"
)

COHORT_SERVED_TARGETS = f"""
SELECT user_id, age_band, gender_label, tier, recommendation
FROM ({_LABELLED_RECOMMENDATIONS}) WHERE tier LIKE 'cohort%'
"""

SERVING_TABLE = f"""
SELECT DISTINCT user_id, age_band, gender_label, tier, recommendation
FROM ({_LABELLED_RECOMMENDATIONS}) WHERE tier <> 'none'
"""

WRITTEN_RESULT = f"""
SELECT user_id, nullif(age_range, '') AS age_range, nullif(gender, '') AS gender,
       nullif(note, '') AS note, tier, recommendation::VARCHAR AS recommendation
FROM ({SERVED_TARGETS})
"""

NEAREST_PRODUCTS = f"""
WITH used AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM product_factors WHERE norm > 0
)
SELECT tier, product_id,
       row_number() OVER (PARTITION BY tier, product_id
                          ORDER BY round(similarity, 9) DESC, similar_product_id)::INTEGER
           AS list_rank,
       similar_product_id, similarity
FROM (SELECT tier, u.product_id, p.product_id AS similar_product_id,
             {DOT_PRODUCT} / (u.norm * p.norm) AS similarity
      FROM used u JOIN used p USING (tier) WHERE u.product_id <> p.product_id)
QUALIFY list_rank <= 5
"""

EXPLAINED_LISTS = f"""
WITH used AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM product_factors
    WHERE tier = 'user' AND norm > 0
), offers AS (
    SELECT t.user_id, list_rank, t.product_id, u.product_id AS bought,
           {DOT_PRODUCT} / (u.norm * p.norm) AS similarity
    FROM ({TOP_UNSEEN}) t
    LEFT JOIN used p USING (product_id)
    LEFT JOIN (FROM ({CONVERTED_PAIRS}) JOIN used USING (product_id)) u ON u.user_id = t.user_id
)
SELECT user_id, list_rank, product_id, count(bought) OVER place AS history_count,
       if(similarity IS NULL, NULL, bought) AS because_product_id, similarity
FROM offers
WINDOW place AS (PARTITION BY user_id, list_rank)
QUALIFY row_number() OVER (place ORDER BY round(similarity, 9) DESC, bought) = 1
"""
