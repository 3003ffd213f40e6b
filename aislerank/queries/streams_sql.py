"""DuckDB reference SQL for the final output of `streams` queries with no batch equivalent."""

from aislerank.queries.cohorts_sql import COHORT_EVENTS
from aislerank.queries.logs_sql import IS_WITHIN_LIMITS, PARSED_LINES
from aislerank.queries.products_sql import PRODUCT_SCORES, RAW_POPULARITY

FILE_ACCOUNTS = f"""
SELECT file_name, log_kind, count(*) FILTER (is_skipped) AS skipped_lines,
       count(*) FILTER (NOT is_skipped AND NOT is_valid) AS invalid_lines,
       count(*) FILTER (is_valid) AS valid_lines,
       count(*) FILTER ({IS_WITHIN_LIMITS}) AS kept_lines,
       coalesce(sum(measure) FILTER ({IS_WITHIN_LIMITS}), 0)::BIGINT AS kept_measure
FROM ({PARSED_LINES}) GROUP BY file_name, log_kind
"""

PRODUCT_TOTALS_AND_SCORES = f"""
SELECT product_id, click_total, purchase_cnt, pop_rate, product_score
FROM ({PRODUCT_SCORES}) JOIN ({RAW_POPULARITY}) USING (product_id)
"""

DAILY_COHORT_ACTIVITY = f"""
SELECT cohort, dt, count(*) FILTER (log_kind = 'click') AS click_rows,
       coalesce(sum(measure) FILTER (log_kind = 'click'), 0)::BIGINT AS click_total,
       count(*) FILTER (log_kind = 'purchase') AS purchase_rows,
       coalesce(sum(measure) FILTER (log_kind = 'purchase'), 0)::BIGINT AS purchase_total
FROM ({COHORT_EVENTS}) WHERE dt IS NOT NULL GROUP BY cohort, dt
"""
