"""Check that every query with an exact result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aislerank.execution import configured
from aislerank.queries import (
    cohorts,
    cohorts_sql,
    conversions,
    conversions_sql,
    monitoring,
    monitoring_sql,
    products,
    products_sql,
    ratings,
    ratings_sql,
    routing,
    routing_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    updates,
    updates_sql,
)
from tests.support import NO_BROADCAST_CONF, assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    cohorts.age_bands: cohorts_sql.AGE_BANDS,
    cohorts.fill_gender: cohorts_sql.GENDER_LABELS,
    cohorts.clean_demographics: cohorts_sql.LABELLED_PEOPLE,
    cohorts.encode_labels: cohorts_sql.LABEL_CODES,
    cohorts.assign_cohorts: cohorts_sql.COHORT_KEYS,
    cohorts.cohort_events: cohorts_sql.COHORT_EVENTS,
    cohorts.cohort_summary: cohorts_sql.COHORT_SUMMARY,
    products.category_price_stats: products_sql.CATEGORY_PRICE_STATS,
    products.relative_price: products_sql.RELATIVE_PRICES,
    products.purchase_popularity: products_sql.PURCHASE_POPULARITY,
    products.click_popularity: products_sql.CLICK_POPULARITY,
    products.blend_popularity: products_sql.RAW_POPULARITY,
    products.scale_popularity: products_sql.SCALED_POPULARITY,
    products.product_scores: products_sql.PRODUCT_SCORES,
    products.cohort_product_scores: products_sql.COHORT_PRODUCT_SCORES,
    products.best_scored_unseen: products_sql.BEST_SCORED_UNSEEN,
    products.bought_together: products_sql.BOUGHT_TOGETHER,
    conversions.attribute_clicks: conversions_sql.ATTRIBUTED_CLICKS,
    conversions.collapse_conversions: conversions_sql.CONVERSIONS,
    conversions.conversion_funnel: conversions_sql.CONVERSION_FUNNEL,
    conversions.conversion_lag: conversions_sql.CONVERSION_LAG,
    conversions.prepare_features: conversions_sql.PRODUCT_FEATURES,
    conversions.prepare_cohort_features: conversions_sql.SCORED_COHORT_CONVERSIONS,
    ratings.product_share: ratings_sql.PRODUCT_SHARES,
    ratings.interaction_totals: ratings_sql.INTERACTION_TOTALS,
    ratings.purchase_ratings: ratings_sql.PURCHASE_RATINGS,
    ratings.cohort_purchase_ratings: ratings_sql.COHORT_PURCHASE_RATINGS,
    ratings.click_ratings: ratings_sql.COHORT_CLICK_RATINGS,
    ratings.pivot_ratings: ratings_sql.COHORT_CLICK_MATRIX,
    ratings.pivot_columns: ratings_sql.COHORT_CLICK_COLUMNS,
    ratings.unpivot_ratings: ratings_sql.COHORT_PURCHASE_CELLS,
    ratings.unseen_candidates: ratings_sql.UNSEEN_CANDIDATES,
    routing.warm_targets: routing_sql.WARM_TARGETS,
    routing.cold_targets: routing_sql.COLD_TARGETS,
    routing.cohorts_without_conversions: routing_sql.COHORTS_WITHOUT_CONVERSIONS,
    routing.converting_target_cohorts: routing_sql.CONVERTING_TARGET_COHORTS,
    routing.route_targets: routing_sql.TARGET_ROUTES,
    training.index_ids: training_sql.DENSE_INDEXES,
    training.split_subjects: training_sql.SUBJECT_SPLIT,
    training.mask_holdout: training_sql.SPLIT_RATINGS,
    training.fit_biases: training_sql.BIASES,
    serving.top_k_unseen: serving_sql.TOP_UNSEEN,
    serving.top_k_with_biases: serving_sql.TOP_UNSEEN_WITH_BIASES,
    serving.similar_products: serving_sql.NEAREST_PRODUCTS,
    serving.explain_recommendations: serving_sql.EXPLAINED_LISTS,
    serving.collect_ranked: serving_sql.COHORT_LISTS,
    serving.fan_out_cohorts: serving_sql.COHORT_SERVED_TARGETS,
    serving.merge_tiers: serving_sql.SERVING_TABLE,
    serving.attach_to_targets: serving_sql.SERVED_TARGETS,
    serving.write_recommendations: serving_sql.WRITTEN_RESULT,
    monitoring.predict_pairs: monitoring_sql.CLICKED_PAIR_PREDICTIONS,
    monitoring.predict_all: monitoring_sql.PREDICTION_SUMMARY,
    monitoring.train_rmse: monitoring_sql.TRAINING_ERROR,
    monitoring.holdout_rmse: monitoring_sql.HOLDOUT_ERROR,
    monitoring.saved_model_hit_rate: monitoring_sql.HIT_RATES,
    monitoring.recommendation_exposure: monitoring_sql.PRODUCT_EXPOSURE,
    monitoring.audit_served_lists: monitoring_sql.LIST_AUDIT,
    updates.upsert_user_profiles: updates_sql.MERGED_PROFILES,
    updates.merge_new_conversions: updates_sql.MERGED_CONVERSIONS,
    updates.refresh_recommendations: updates_sql.REFRESHED_LISTS,
    streams.stream_log_files: streams_sql.FILE_ACCOUNTS,
    streams.stream_product_scores: streams_sql.PRODUCT_TOTALS_AND_SCORES,
    streams.stream_conversions: conversions_sql.CONVERSIONS,
    streams.stream_cohort_activity: streams_sql.DAILY_COHORT_ACTIVITY,
    streams.stream_serve_targets: serving_sql.SERVED_TARGETS,
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def results(request, spark):
    """Return a dataset folder and a future for each query's result on it.

    The messy dataset runs with broadcasting disabled to cover the large-table code paths.
    """
    folder = request.getfixturevalue(request.param)

    def run_query(query):
        return query(spark, folder).toArrow()

    conf = NO_BROADCAST_CONF if request.param == "messy" else {}
    with configured(spark, conf), ThreadPoolExecutor(4) as pool:
        return folder, {
            query: pool.submit(run_query, query) for query in REFERENCE_SQL_BY_QUERY
        }


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, query):
    folder, futures = results
    assert_same_table(
        futures[query].result(), run_sql(folder, REFERENCE_SQL_BY_QUERY[query])
    )
