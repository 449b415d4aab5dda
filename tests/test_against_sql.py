"""Check the rows and schema of every SQL-expressible query against its reference SQL."""

import pytest

from studylog.analytics import (
    activity,
    activity_sql,
    answers,
    answers_sql,
    cards,
    cards_sql,
    decks,
    decks_sql,
    retention,
    retention_sql,
    schedule,
    schedule_sql,
)
from studylog.audits import (
    cleaning,
    cleaning_sql,
    exports,
    exports_sql,
    privacy,
    privacy_sql,
    release,
    release_sql,
    steps,
    steps_sql,
)
from studylog.plans import (
    build,
    build_sql,
    landing,
    landing_sql,
    layout,
    layout_sql,
    profile,
    profile_sql,
    serving,
    serving_sql,
    transfer,
    transfer_sql,
    views,
    views_sql,
    withdrawal,
)
from studylog.streaming import totals, totals_sql
from tests.support.comparison import assert_matches_sql

SQL_BY_QUERY = {
    build.build_revlogs_query: build_sql.BUILT_REVLOGS,
    build.build_cards_query: build_sql.BUILT_CARDS,
    build.build_decks_query: build_sql.BUILT_DECKS,
    build.shared_id_dictionary_query: build_sql.SHARED_ID_DICTIONARY,
    build.rebuild_users_query: build_sql.REBUILT_RELEASE,
    build.overwrite_user_partitions_query: build_sql.OVERWRITTEN_DECK_PARTITIONS,
    build.skip_empty_tables_query: build_sql.SKIPPED_PARTITIONS,
    landing.scan_export_files_query: landing_sql.FIRST_DELIVERY_FILES,
    landing.scan_user_exports_query: landing_sql.REEXPORTING_USERS_FILES,
    serving.scan_user_query: serving_sql.REQUESTED_USERS_REVIEWS_SQL,
    serving.scan_registered_users_query: serving_sql.KNOWN_USERS_CARDS_SQL,
    serving.load_warehouse_query: serving_sql.WAREHOUSE_VIEW_SQL,
    serving.refresh_warehouse_query: serving_sql.REFRESHED_WAREHOUSE_SQL,
    withdrawal.copy_without_users_query: transfer_sql.WITHDRAWAL_RECEIPT_SQL,
    landing.user_id_from_path_query: landing_sql.USER_IDS_FROM_PATHS,
    transfer.extract_user_subset_query: transfer_sql.USER_SUBSET_SQL,
    transfer.extract_requested_subset_query: transfer_sql.REQUESTED_SUBSET_SQL,
    layout.write_partitioned_query: layout_sql.PARTITION_SIZES_SQL,
    layout.scan_table_query: layout_sql.STORED_REVIEWS_SQL,
    views.preview_reviews_query: views_sql.PREVIEW_REVIEWS_SQL,
    views.describe_joined_query: views_sql.JOINED_STATISTICS_SQL,
    views.user_review_view_query: views_sql.USER_REVIEW_VIEW_SQL,
    profile.table_shape_query: profile_sql.TABLE_SHAPES_SQL,
    profile.describe_table_query: profile_sql.REVLOGS_PROFILE_SQL,
    profile.profile_dataset_query: profile_sql.DATASET_PROFILE_SQL,
    cleaning.label_learning_sequences_query: cleaning_sql.LEARNING_SEQUENCE_LABELS,
    cleaning.cleaning_funnel_query: cleaning_sql.CLEANING_FUNNEL,
    cleaning.learning_episodes_query: cleaning_sql.LEARNING_EPISODES,
    exports.audit_export_order_query: exports_sql.EXPORT_ORDER_AUDIT,
    exports.interval_chain_breaks_query: exports_sql.INTERVAL_CHAIN_BREAKS,
    release.audit_references_query: release_sql.LINK_AUDIT,
    release.audit_published_revlogs_query: release_sql.PUBLISHED_REVLOGS_AUDIT,
    release.elapsed_corrections_query: release_sql.ELAPSED_CORRECTIONS,
    release.plan_rebuild_query: release_sql.REBUILD_PLAN,
    steps.filter_valid_reviews_query: build_sql.VALID_REVIEWS,
    steps.project_reviews_query: steps_sql.PROJECTED_REVIEWS,
    steps.project_cards_query: steps_sql.PROJECTED_CARDS,
    steps.project_decks_query: steps_sql.PROJECTED_DECKS,
    steps.card_review_index_query: steps_sql.CARD_INDEXES,
    steps.flag_learn_start_query: steps_sql.LEARN_START_FLAGS,
    steps.sequence_group_query: steps_sql.SEQUENCE_GROUPS,
    steps.last_learn_start_query: steps_sql.LAST_LEARN_STARTS,
    steps.attach_last_learn_start_query: steps_sql.REVIEWS_WITH_LAST_START,
    steps.keep_last_sequence_query: steps_sql.LAST_SEQUENCES,
    steps.drop_incomplete_histories_query: steps_sql.COMPLETE_HISTORIES,
    steps.recode_state_query: steps_sql.PUBLISHED_STATES,
    steps.rollover_day_query: steps_sql.ROLLOVER_DAYS,
    steps.rebase_day_offset_query: steps_sql.DAY_OFFSETS,
    steps.elapsed_days_query: steps_sql.DAY_GAPS,
    steps.elapsed_seconds_query: steps_sql.SECOND_GAPS,
    steps.first_review_sentinel_query: steps_sql.PUBLISHED_GAPS,
    steps.rekey_review_cards_query: steps_sql.REVIEW_CARD_CODES,
    steps.sort_reviews_by_time_query: steps_sql.TIME_ORDER,
    steps.project_public_revlogs_query: build_sql.BUILT_REVLOGS,
    steps.factorize_first_seen_query: steps_sql.NOTE_CODES,
    steps.rekey_cards_query: build_sql.REKEYED_CARDS,
    steps.rekey_decks_query: build_sql.REKEYED_DECKS,
    steps.review_ordinal_query: build_sql.NUMBERED_REVIEWS,
    steps.join_reviews_cards_query: steps_sql.REVIEWS_WITH_CARDS,
    steps.join_reviews_decks_query: steps_sql.REVIEWS_WITH_DECKS,
    activity.user_summaries_query: activity_sql.USER_SUMMARIES,
    activity.daily_activity_query: activity_sql.DAILY_ACTIVITY,
    activity.study_streaks_query: activity_sql.STUDY_STREAKS,
    activity.study_sessions_query: activity_sql.STUDY_SESSIONS,
    activity.hourly_breakdown_query: activity_sql.HOURLY_BREAKDOWN,
    activity.monthly_cohorts_query: activity_sql.MONTHLY_COHORTS,
    answers.answer_button_counts_query: answers_sql.ANSWER_BUTTON_COUNTS,
    answers.state_transitions_query: answers_sql.STATE_TRANSITIONS,
    answers.interval_growth_query: answers_sql.INTERVAL_GROWTH,
    answers.frequent_rating_patterns_query: answers_sql.FREQUENT_RATING_PATTERNS,
    cards.card_summaries_query: cards_sql.CARD_SUMMARIES,
    cards.card_histories_query: cards_sql.CARD_HISTORIES,
    cards.card_history_pages_query: cards_sql.CARD_HISTORY_PAGES,
    cards.hardest_cards_query: cards_sql.HARDEST_CARDS,
    cards.shared_card_difficulty_query: cards_sql.SHARED_CARD_DIFFICULTY,
    decks.deck_summaries_query: decks_sql.DECK_SUMMARIES,
    decks.preset_summaries_query: decks_sql.PRESET_SUMMARIES,
    decks.deck_ancestry_query: decks_sql.DECK_ANCESTRY,
    decks.deck_subtree_totals_query: decks_sql.DECK_SUBTREE_TOTALS,
    decks.linked_deck_groups_query: decks_sql.LINKED_DECK_GROUPS,
    retention.true_retention_query: retention_sql.TRUE_RETENTION,
    retention.forgetting_curve_query: retention_sql.FORGETTING_CURVE,
    retention.first_rating_retention_query: retention_sql.FIRST_RATING_RETENTION,
    retention.time_to_first_lapse_query: retention_sql.TIME_TO_FIRST_LAPSE,
    retention.sibling_interference_query: retention_sql.SIBLING_INTERFERENCE,
    privacy.reidentification_risk_query: privacy_sql.REIDENTIFICATION_RISK,
    schedule.replay_collections_query: schedule_sql.REPLAYED_COLLECTIONS,
    schedule.future_due_query: schedule_sql.FUTURE_DUE,
    schedule.card_maturity_counts_query: schedule_sql.CARD_MATURITY_COUNTS,
    schedule.review_lateness_query: schedule_sql.REVIEW_LATENESS,
    schedule.score_scheduler_query: schedule_sql.SCHEDULER_SCORES,
    totals.stream_card_state_query: totals_sql.CARD_STATES,
    totals.stream_daily_totals_query: totals_sql.DAILY_TOTALS,
    totals.stream_study_sessions_query: totals_sql.SESSION_SPANS,
    totals.stream_profile_query: totals_sql.RUNNING_PROFILE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
