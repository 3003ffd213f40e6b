"""DuckDB reference queries for exact results in `logs`, using views named after the tables."""

RAW_EVENTS = """
SELECT 'click' AS log_kind, seq, user_id, product_id, measure, dt FROM click_log
UNION ALL
SELECT 'purchase', seq, user_id, product_id, measure, dt FROM purchase_log
"""

IS_WITHIN_LIMITS = "measure < CASE log_kind WHEN 'click' THEN 100 ELSE 10 END"

PLAUSIBLE_EVENTS = f"SELECT * FROM ({RAW_EVENTS}) WHERE {IS_WITHIN_LIMITS}"

MEASURE_DISTRIBUTION = f"""
SELECT log_kind, measure, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       max(share) AS cumulative_share, {IS_WITHIN_LIMITS} AS is_kept
FROM (SELECT *, cume_dist() OVER (PARTITION BY log_kind ORDER BY measure) AS share
      FROM ({RAW_EVENTS}) WHERE measure IS NOT NULL)
GROUP BY log_kind, measure
"""

INPUT_CHECKS = f"""
WITH people AS (
    SELECT 'user_profiles' AS input_name, user_id, age_range FROM user_profiles
    UNION ALL SELECT 'target_users', user_id, age_range FROM target_users
), failures AS (
    SELECT input_name, [
        CASE WHEN user_id IS NULL THEN 'missing_id' END,
        CASE WHEN count(user_id) OVER (PARTITION BY input_name, user_id) > 1 THEN 'repeated_id' END,
        CASE WHEN age_range NOT IN ('', 'unknown', '-14', '15-19', '20-24', '25-29', '30-34',
            '35-39', '40-44', '45-49', '50-54', '55-59', '60-64', '65-69', '70-') THEN 'bad_age' END
    ] AS failed FROM people
    UNION ALL SELECT 'products', [
        CASE WHEN product_id IS NULL THEN 'missing_id' END,
        CASE WHEN count(product_id) OVER (PARTITION BY product_id) > 1 THEN 'repeated_id' END,
        CASE WHEN category IS NULL OR category = '' THEN 'missing_category' END,
        CASE WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'bad_price' END
    ] FROM products
    UNION ALL SELECT log_kind || '_log', [
        CASE WHEN user_id IS NULL OR product_id IS NULL THEN 'missing_id' END,
        CASE WHEN dt IS NULL THEN 'missing_date' END,
        CASE WHEN measure IS NULL OR measure < 1 OR NOT {IS_WITHIN_LIMITS} THEN 'bad_measure' END,
        CASE WHEN user_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM user_profiles u WHERE u.user_id = e.user_id) THEN 'unknown_user' END,
        CASE WHEN product_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM products p WHERE p.product_id = e.product_id) THEN 'unknown_product' END
    ] FROM ({RAW_EVENTS}) e
), applicable AS (
    SELECT unnest(names) AS input_name, checks FROM (VALUES
        (['user_profiles', 'target_users'], ['missing_id', 'repeated_id', 'bad_age']),
        (['products'], ['missing_id', 'repeated_id', 'missing_category', 'bad_price']),
        (['click_log', 'purchase_log'],
         ['missing_id', 'missing_date', 'bad_measure', 'unknown_user', 'unknown_product'])
    ) AS t(names, checks)
)
SELECT input_name, check_name,
       count(*) FILTER (list_contains(failed, check_name)) AS failed_rows,
       count(failed) AS total_rows
FROM (SELECT input_name, unnest(checks) AS check_name FROM applicable)
LEFT JOIN failures USING (input_name)
GROUP BY input_name, check_name
"""

PARSED_LINES = """
WITH split AS (
    SELECT *, [regexp_replace(field, '(?s)^"(.*)"$', '\\1')
               FOR field IN string_split(line, ',')] AS f
    FROM (SELECT DISTINCT * FROM log_lines)
), judged AS (
    SELECT *, line IN ('', 'user_id,product_id,measure,dt') AS is_skipped,
        len(f) = 4
        AND list_bool_and([field = '' OR (regexp_full_match(field, '-?[0-9]+')
                           AND try_cast(field AS BIGINT) IS NOT NULL) FOR field IN f[1:3]])
        AND (f[4] = '' OR (regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND f[4] >= '0001' AND try_cast(f[4] AS DATE) IS NOT NULL)) AS is_valid
    FROM split
)
SELECT file_name, line_no, log_kind, is_skipped, is_valid,
       CASE WHEN is_valid THEN try_cast(f[1] AS BIGINT) END AS user_id,
       CASE WHEN is_valid THEN try_cast(f[2] AS BIGINT) END AS product_id,
       CASE WHEN is_valid THEN try_cast(f[3] AS BIGINT) END AS measure,
       CASE WHEN is_valid THEN try_cast(f[4] AS DATE) END AS dt
FROM judged
"""

INGESTED_LINES = (
    f"SELECT * EXCLUDE (is_skipped) FROM ({PARSED_LINES}) WHERE NOT is_skipped"
)

# Exported events followed by newly ingested ones, with `seq` renumbered across both.
OLD_AND_NEW_EVENTS = f"""
SELECT * REPLACE (row_number() OVER (ORDER BY file_name NULLS FIRST, seq) AS seq)
FROM ({RAW_EVENTS} UNION ALL BY NAME
      SELECT log_kind, file_name, line_no AS seq, user_id, product_id, measure, dt
      FROM ({PARSED_LINES}) WHERE is_valid)
WHERE {IS_WITHIN_LIMITS}
"""

_CONVERTED_PAIRS_TEMPLATE = """
WITH acts AS ({events})
SELECT DISTINCT user_id, product_id FROM acts c JOIN acts p USING (user_id, product_id)
WHERE c.log_kind = 'click' AND p.log_kind = 'purchase' AND c.dt <= p.dt
"""

CONVERTED_PAIRS = _CONVERTED_PAIRS_TEMPLATE.format(events=PLAUSIBLE_EVENTS)

OLD_AND_NEW_CONVERTED_PAIRS = _CONVERTED_PAIRS_TEMPLATE.format(
    events=OLD_AND_NEW_EVENTS
)
