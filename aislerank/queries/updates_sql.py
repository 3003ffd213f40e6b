"""DuckDB reference SQL for the `updates` queries, using a full recompute and diff."""

from aislerank.queries.conversions_sql import CONVERSIONS, OLD_AND_NEW_CONVERSIONS
from aislerank.queries.serving_sql import PERSONAL_LISTS, PERSONAL_LISTS_AFTER_DELIVERY

_DEDUPLICATED_PROFILES_TEMPLATE = """
SELECT user_id, age_range, gender FROM {table} WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY age_range DESC NULLS LAST, gender DESC NULLS LAST) = 1
"""

MERGED_PROFILES = f"""
WITH march AS ({_DEDUPLICATED_PROFILES_TEMPLATE.format(table="user_profiles")}),
     april AS ({_DEDUPLICATED_PROFILES_TEMPLATE.format(table="target_users")})
SELECT a.*, CASE WHEN m.user_id IS NULL THEN 'inserted'
                 WHEN a.age_range IS DISTINCT FROM m.age_range
                   OR a.gender IS DISTINCT FROM m.gender THEN 'updated'
                 ELSE 'unchanged' END AS merge_status
FROM april a LEFT JOIN march m ON a.user_id = m.user_id
UNION ALL
SELECT *, 'unchanged' FROM march ANTI JOIN april USING (user_id)
"""

MERGED_CONVERSIONS = f"""
SELECT n.*, CASE WHEN o.measure_click IS NULL THEN 'inserted'
                 WHEN n.measure_click <> o.measure_click
                   OR n.measure_purchase <> o.measure_purchase THEN 'updated'
                 ELSE 'unchanged' END AS merge_status
FROM ({OLD_AND_NEW_CONVERSIONS}) n
LEFT JOIN ({CONVERSIONS}) o USING (user_id, product_id, dt_purchase)
"""

REFRESHED_LISTS = f"""
SELECT n.*, n.recommendation <> o.recommendation AS is_changed
FROM ({PERSONAL_LISTS_AFTER_DELIVERY}) n JOIN ({PERSONAL_LISTS}) o USING (user_id)
"""
