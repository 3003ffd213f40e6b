"""DuckDB reference queries for `cohorts`, run against views named after the tables."""

from aislerank.queries.logs_sql import PLAUSIBLE_EVENTS

LABEL_COLUMNS = """
CASE WHEN age_range IN ('-14', '15-19') THEN '-19'
     WHEN age_range IN ('20-24', '25-29', '30-34', '35-39', '40-44', '45-49', '50-54', '55-59')
         THEN age_range[1] || '0-' || age_range[1] || '9'
     WHEN age_range IN ('60-64', '65-69', '70-') THEN '609'
     ELSE '109' END AS age_band,
coalesce(nullif(nullif(gender, ''), 'unknown'), '3') AS gender_label
"""

LABELLED_PEOPLE = f"""
SELECT *, {LABEL_COLUMNS} FROM (
    SELECT 'user_profiles' AS input_name, user_id, age_range, gender FROM user_profiles
    UNION ALL SELECT 'target_users', user_id, age_range, gender FROM target_users)
"""

AGE_BANDS = f"SELECT input_name, user_id, age_range, age_band FROM ({LABELLED_PEOPLE})"

GENDER_LABELS = (
    f"SELECT input_name, user_id, gender, gender_label FROM ({LABELLED_PEOPLE})"
)

LABEL_CODES = f"""
WITH people AS ({LABELLED_PEOPLE}), counted AS (
    SELECT label_kind, label,
           count(*) FILTER (input_name = 'user_profiles') AS user_rows,
           count(*) FILTER (input_name = 'target_users') AS target_rows
    FROM (SELECT input_name, 'age_band' AS label_kind, age_band AS label FROM people
          UNION ALL SELECT input_name, 'gender_label', gender_label FROM people)
    GROUP BY label_kind, label
)
SELECT label_kind, label,
       CASE WHEN user_rows > 0
            THEN rank() OVER (PARTITION BY label_kind, user_rows > 0 ORDER BY label) - 1
       END::INTEGER AS label_code,
       user_rows, target_rows
FROM counted
"""

PEOPLE_IN_COHORTS = f"""
WITH codes AS ({LABEL_CODES})
SELECT p.*, a.label_code || '_' || g.label_code AS cohort
FROM ({LABELLED_PEOPLE}) p
JOIN codes a ON a.label_kind = 'age_band' AND a.label = p.age_band
JOIN codes g ON g.label_kind = 'gender_label' AND g.label = p.gender_label
"""

COHORT_KEYS = f"SELECT * EXCLUDE (age_range, gender) FROM ({PEOPLE_IN_COHORTS})"

USERS_IN_COHORTS = (
    f"SELECT * FROM ({PEOPLE_IN_COHORTS}) WHERE input_name = 'user_profiles'"
)

TARGETS_IN_COHORTS = (
    f"SELECT * FROM ({PEOPLE_IN_COHORTS}) WHERE input_name = 'target_users'"
)

COHORT_EVENTS = f"""
SELECT log_kind, seq, cohort, product_id, measure, dt
FROM ({PLAUSIBLE_EVENTS}) JOIN ({USERS_IN_COHORTS}) USING (user_id)
"""

COHORT_SUMMARY = f"""
SELECT cohort, age_band, gender_label,
       count(DISTINCT member) AS members,
       count(DISTINCT user_id) FILTER (input_name = 'target_users') AS targets,
       count(DISTINCT member) FILTER (
           member IN (SELECT user_id FROM click_log WHERE measure < 100)) AS clickers,
       count(DISTINCT member) FILTER (
           member IN (SELECT user_id FROM purchase_log WHERE measure < 10)) AS buyers,
       count(DISTINCT member) FILTER (member IN (
           SELECT user_id FROM click_log c JOIN purchase_log p USING (user_id, product_id)
           WHERE c.measure < 100 AND p.measure < 10 AND c.dt <= p.dt)) AS converters
FROM (SELECT *, CASE WHEN input_name = 'user_profiles' THEN user_id END AS member
      FROM ({PEOPLE_IN_COHORTS}) WHERE cohort IS NOT NULL)
GROUP BY cohort, age_band, gender_label
"""
