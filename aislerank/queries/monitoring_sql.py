"""DuckDB reference queries for `monitoring`, using brute-force scoring of every pair."""

from aislerank.queries.routing_sql import TARGET_ROUTES
from aislerank.queries.serving_sql import (
    DOT_PRODUCT,
    SERVED_TARGETS,
    TOP_UNSEEN,
    USER_TIER_MEAN,
)
from aislerank.queries.training_sql import SPLIT_RATINGS

# Adds a prediction to each row of `cells`, which the enclosing query must define.
_PREDICTED_CELLS = f"""
SELECT cells.*, u.bias IS NOT NULL AS known_user, p.bias IS NOT NULL AS known_product,
       {USER_TIER_MEAN} + coalesce(u.bias, 0) + coalesce(p.bias, 0) + coalesce({DOT_PRODUCT}, 0)
           AS prediction
FROM cells
LEFT JOIN user_factors u USING (user_id)
LEFT JOIN (SELECT * FROM product_factors WHERE tier = 'user') p USING (product_id)
"""

CLICKED_PAIR_PREDICTIONS = f"""
WITH cells AS (
    SELECT DISTINCT user_id, product_id FROM click_log
    WHERE measure < 100 AND user_id IS NOT NULL AND product_id IS NOT NULL
)
{_PREDICTED_CELLS}
"""

PREDICTION_SUMMARY = f"""
SELECT user_id, count(*) AS cell_count, min(prediction) AS min_prediction,
       avg(prediction) AS mean_prediction, max(prediction) AS max_prediction,
       arg_min(product_id, (-prediction, product_id)) AS best_product_id
FROM (SELECT user_id, product_id, {USER_TIER_MEAN} + u.bias + p.bias + {DOT_PRODUCT} AS prediction
      FROM user_factors u, product_factors p WHERE tier = 'user')
GROUP BY user_id
"""

_ERROR_METRICS = (
    "count(*) AS cell_count, sqrt(avg(pow(rating - prediction, 2))) AS rmse"
)

TRAINING_ERROR = f"""
WITH cells AS (SELECT * FROM ({SPLIT_RATINGS}) WHERE split_name = 'train')
SELECT {_ERROR_METRICS} FROM ({_PREDICTED_CELLS})
"""

HOLDOUT_ERROR = f"""
WITH sides AS MATERIALIZED ({SPLIT_RATINGS}), cells AS (
    SELECT user_id, product_id, coalesce(sides.rating, 0) AS rating,
           sides.rating IS NOT NULL AS is_rated
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM sides WHERE split_name = 'holdout'),
                        (SELECT DISTINCT product_id FROM sides))
    LEFT JOIN sides USING (user_id, product_id)
), predicted AS MATERIALIZED ({_PREDICTED_CELLS})
SELECT false AS include_unrated, {_ERROR_METRICS} FROM predicted WHERE is_rated
UNION ALL SELECT true, {_ERROR_METRICS} FROM predicted
"""

HIT_RATES = f"""
WITH rankings AS (SELECT unnest(['dot', 'biased']) AS ranking), baskets AS (
    SELECT user_id, list(DISTINCT product_id) AS bought FROM purchase_log
    WHERE measure < 10 AND product_id IS NOT NULL GROUP BY user_id
), scored AS (
    SELECT user_id, product_id, p.bias, {DOT_PRODUCT} AS dot
    FROM (SELECT * FROM user_factors SEMI JOIN baskets USING (user_id)) u, product_factors p
    WHERE tier = 'user'
), lists AS (
    SELECT ranking, user_id,
           arg_min(product_id, (-dot - if(ranking = 'biased', bias, 0), product_id), 5) AS listed
    FROM scored, rankings GROUP BY ranking, user_id
), judged AS (
    SELECT ranking, len(list_intersect(listed, bought)) AS hits, len(bought) AS wanted
    FROM lists JOIN baskets USING (user_id)
)
SELECT ranking, count(hits) AS user_count, avg((hits > 0)::INTEGER) AS hit_rate,
       avg(hits / 5) AS precision_at_5, avg(hits / wanted) AS recall_at_5
FROM rankings LEFT JOIN judged USING (ranking) GROUP BY ranking
"""

PRODUCT_EXPOSURE = f"""
SELECT product_id, count(list_rank) AS list_count, count(*) FILTER (list_rank = 1) AS first_count,
       avg(list_rank) AS mean_rank,
       count(list_rank) / nullif(sum(count(list_rank)) OVER (), 0)::DOUBLE AS exposure_share
FROM product_factors LEFT JOIN ({TOP_UNSEEN}) USING (product_id)
WHERE tier = 'user' GROUP BY product_id
"""

LIST_AUDIT = f"""
WITH served AS MATERIALIZED (
    SELECT s.*, r.tier AS fresh_tier
    FROM ({SERVED_TARGETS}) s
    JOIN (SELECT DISTINCT user_id, age_range, gender, tier FROM ({TARGET_ROUTES})) r
      ON (s.user_id, s.age_range, s.gender) IS NOT DISTINCT FROM (r.user_id, r.age_range, r.gender)
), entries AS (
    SELECT tier, product_id,
           NOT EXISTS (FROM products p WHERE p.product_id = e.product_id) AS is_delisted,
           EXISTS (FROM purchase_log p WHERE p.user_id = e.user_id AND p.product_id = e.product_id
                                         AND measure < 10) AS is_bought
    FROM (SELECT tier, user_id, unnest(recommendation) AS product_id FROM served) e
)
SELECT *
FROM (SELECT unnest(['user', 'cohort_purchase', 'cohort_click', 'none']) AS tier) t,
     (SELECT count(*) AS target_rows, count(*) FILTER (len(recommendation) < 5) AS short_lists,
             count(*) FILTER (tier <> fresh_tier) AS rerouted_rows
      FROM served WHERE tier = t.tier),
     (SELECT count(*) AS entries, count(DISTINCT product_id) AS listed_products,
             count(*) FILTER (is_delisted) AS delisted_entries,
             count(*) FILTER (is_bought) AS bought_entries
      FROM entries WHERE tier = t.tier)
"""
