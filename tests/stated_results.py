"""Map each query whose result can be expressed in SQL to its reference SQL."""

from quayside.plans.athletes import queries as athletes
from quayside.plans.athletes import sql as athletes_sql
from quayside.plans.cards import queries as cards
from quayside.plans.cards import sql as cards_sql
from quayside.plans.devices import queries as devices
from quayside.plans.devices import sql as devices_sql
from quayside.plans.games import queries as games
from quayside.plans.games import sql as games_sql
from quayside.plans.incidents import queries as incidents
from quayside.plans.incidents import sql as incidents_sql
from quayside.plans.members import queries as members
from quayside.plans.members import sql as members_sql
from quayside.plans.sensors import queries as sensors
from quayside.plans.sensors import sql as sensors_sql
from quayside.plans.servers import queries as servers
from quayside.plans.servers import sql as servers_sql
from quayside.plans.stores import queries as stores
from quayside.plans.stores import sql as stores_sql
from quayside.plans.tolls import queries as tolls
from quayside.plans.tolls import sql as tolls_sql

REFERENCE_SQL = {
    games.game_logs_raw_load: games_sql.TYPED_LOGS,
    games.game_logs_current_feed: games_sql.LOGS_WITHOUT_AGENT,
    games.game_logs_enrich: games_sql.ENRICHED_EVENTS,
    games.game_logs_incremental_merge: games_sql.EVENTS_AFTER_TWO_MERGES,
    games.game_logs_auto_ingest: games_sql.TYPED_LANDING,
    games.game_rejected_lines: games_sql.REJECTED_LINES,
    games.game_raw_purge: games_sql.RAW_WITHOUT_TEST_RECORDS,
    games.game_enriched_purge: games_sql.EVENTS_WITHOUT_TEST_GAMER,
    games.game_session_lengths: games_sql.SESSION_LENGTHS,
    games.session_length_by_time_of_day: games_sql.SESSIONS_BY_TIME_OF_DAY,
    games.gamer_cities: games_sql.GAMER_CITIES,
    games.time_of_day_tally: games_sql.TIME_OF_DAY_RANKING,
    games.gamer_play_time: games_sql.PLAY_TIME,
    games.gamer_address_groups: games_sql.ADDRESS_GROUPS,
    games.game_layer_counts: games_sql.LAYER_COUNTS,
    games.game_data_checks: games_sql.DATA_CHECKS,
    games.game_feed_versions: games_sql.FEED_VERSIONS,
    games.game_late_arrivals: games_sql.LATE_ARRIVALS,
    games.game_unmatched_addresses: games_sql.UNMATCHED_ADDRESSES,
    games.ip_range_overlaps: games_sql.RANGE_OVERLAPS,
    cards.card_transactions_refine: cards_sql.REFINED_TRANSACTIONS,
    cards.card_stream_skip_existing: cards_sql.TRANSACTIONS_AFTER_STREAM_START,
    cards.card_stream_pending_counts: cards_sql.PENDING_COUNTS,
    cards.card_staging_purge: cards_sql.LANDING_AFTER_PURGE,
    cards.card_load_history: cards_sql.LOAD_HISTORY,
    cards.land_raw_files: cards_sql.LANDING_MANIFEST,
    cards.card_stage_listing: cards_sql.STAGE_LISTING,
    cards.card_small_amounts: cards_sql.SMALL_AMOUNTS,
    cards.card_latest_transaction: cards_sql.LATEST_TRANSACTION,
    cards.card_repeated_transactions: cards_sql.DUPLICATE_TRANSACTIONS,
    cards.card_merchant_daily_totals: cards_sql.MERCHANT_DAILY_TOTALS,
    devices.device_events_shred: devices_sql.FLATTENED_EVENTS,
    devices.device_selected_files_load: devices_sql.SELECTED_DOCUMENTS,
    devices.device_path_lookup: devices_sql.SECOND_EVENT_LOOKUP,
    devices.device_raw_values_split: devices_sql.RAW_VALUE_TOKENS,
    devices.device_json_profile: devices_sql.PATH_PROFILE,
    devices.device_daily_health: devices_sql.DAILY_HEALTH,
    incidents.incident_strict_load: incidents_sql.LOADED_INCIDENTS,
    incidents.incident_truncate_reload: incidents_sql.LOADER_CALL_REPORT,
    incidents.incident_csv_fields: incidents_sql.SPLIT_FIELDS,
    incidents.incident_row_errors: incidents_sql.ROW_ERRORS,
    incidents.incident_load_history: incidents_sql.LOAD_HISTORY,
    incidents.incident_unload_csv: incidents_sql.UNLOADED_LINES,
    incidents.incident_export_reload: incidents_sql.LOADED_INCIDENTS,
    incidents.incident_district_counts: incidents_sql.DISTRICT_COUNTS,
    members.member_history_build: members_sql.HISTORY,
    members.member_history_by_organization: members_sql.ORGANIZATION_FOLDERS,
    members.member_history_compact: members_sql.COMPACTED_TOTALS,
    members.member_contacts_rejoin: members_sql.REBUILT_CONTACTS,
    members.member_catalog_report: members_sql.CATALOG_REPORT,
    members.member_join_losses: members_sql.ORPHAN_MEMBERSHIPS,
    members.membership_organizations: members_sql.REFERENCED_ORGANIZATIONS,
    members.persons_json_inferred_read: members_sql.PERSONS,
    athletes.athlete_clean_load: athletes_sql.CLEAN_ENTRIES,
    athletes.athlete_overall_means: athletes_sql.OVERALL_MEANS,
    athletes.athlete_yearly_means: athletes_sql.YEARLY_MEANS,
    athletes.athlete_drop_report: athletes_sql.DROP_REPORT,
    athletes.athlete_weight_estimate: athletes_sql.ESTIMATED_WEIGHTS,
    athletes.table_snapshot_export: athletes_sql.SNAPSHOT_RECORDS,
    athletes.database_load_modes: athletes_sql.LOAD_MODE_REPORT,
    athletes.csv_inferred_read: athletes_sql.INFERRED_TYPES,
    tolls.toll_consolidate: tolls_sql.CONSOLIDATED_LINES,
    tolls.toll_alignment_check: tolls_sql.FOLDER_ALIGNMENT,
    tolls.toll_stream_load: tolls_sql.PASSAGES,
    tolls.toll_rejected_messages: tolls_sql.REJECTED_MESSAGES,
    tolls.toll_plaza_hourly_stream: tolls_sql.HOURLY_COUNTS,
    tolls.toll_messages_publish: tolls_sql.PUBLISHED_MESSAGES,
    servers.access_log_load: servers_sql.ACCESS_LOG,
    servers.access_log_visitor_export: servers_sql.VISITOR_LINES,
    servers.account_extract: servers_sql.USERS,
    sensors.sensor_stream_stats: sensors_sql.LATEST_STATS,
    sensors.sensor_trailing_stats: sensors_sql.ROLLING_STATS,
    stores.store_as_of: stores_sql.STORES_AT_REPORTING_DATE,
    stores.store_before_change: stores_sql.STORES_BEFORE_ACCIDENT,
    stores.store_clone_at_offset: stores_sql.STORES_A_MINUTE_AGO,
    stores.store_update_column: stores_sql.STORES_WITHOUT_MANAGERS,
    stores.store_restore_managers: stores_sql.RESTORED_STORES,
    stores.store_versions: stores_sql.VERSIONS,
    stores.store_history_read: stores_sql.STORES_AT_REPORTING_DATE,
    stores.store_state_diff: stores_sql.DIFFERENCES,
    stores.store_stream_upsert: stores_sql.CURRENT_STORES,
}
