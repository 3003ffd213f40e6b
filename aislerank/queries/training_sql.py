"""DuckDB reference SQL for the `training` queries that do not require latent factors."""

from aislerank.queries.ratings_sql import PURCHASE_RATINGS

DENSE_INDEXES = f"""
WITH rated AS MATERIALIZED ({PURCHASE_RATINGS})
SELECT side, entity_id, rank() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS dense_index
FROM (SELECT 'user' AS side, user_id AS entity_id FROM rated
      UNION SELECT 'product', product_id FROM rated)
"""

SUBJECT_SPLIT = f"""
SELECT user_id, rank() OVER (ORDER BY md5('2021:' || user_id), user_id) AS shuffle_position,
       CASE WHEN 5 * shuffle_position <= 4 * count(*) OVER () THEN 'train' ELSE 'holdout' END
           AS split_name
FROM (SELECT DISTINCT user_id FROM ({PURCHASE_RATINGS}))
"""

SPLIT_RATINGS = f"""
SELECT user_id, product_id, rating, split_name
FROM ({PURCHASE_RATINGS}) JOIN ({SUBJECT_SPLIT}) USING (user_id)
"""

BIASES = f"""
WITH rated AS MATERIALIZED (
    SELECT *, avg(rating) OVER () AS global_mean, rating - avg(rating) OVER () AS residual
    FROM ({PURCHASE_RATINGS})
), first_products AS (
    SELECT product_id, sum(residual) / (1.002 * count(*)) AS b FROM rated GROUP BY product_id
), first_users AS (
    SELECT user_id, sum(residual - b) / (1.002 * count(*)) AS b
    FROM rated JOIN first_products USING (product_id) GROUP BY user_id
), second_products AS (
    SELECT product_id, sum(residual - b) / (1.002 * count(*)) AS b
    FROM rated JOIN first_users USING (user_id) GROUP BY product_id
), last_sweep AS (
    SELECT * FROM rated JOIN second_products USING (product_id)
)
SELECT 'user' AS side, user_id AS entity_id, count(*) AS rating_count, global_mean,
       sum(residual - b) / (1.002 * count(*)) AS bias
FROM last_sweep GROUP BY user_id, global_mean
UNION ALL
SELECT 'product', product_id, count(*), global_mean, b
FROM last_sweep GROUP BY product_id, global_mean, b
"""
