"""All jobs that can be expressed in SQL, each paired with its reference query."""

from ledgerwind.ingest import (
    audits,
    audits_sql,
    configured,
    configured_sql,
    exports,
    exports_sql,
    incremental,
    inferred,
    inferred_sql,
    quarantine,
    quarantine_sql,
    rejoin,
    rejoin_sql,
)
from ledgerwind.maintenance import (
    archived,
    archived_sql,
    partitions,
    partitions_sql,
    refresh,
    refresh_sql,
    versions,
    versions_sql,
)
from ledgerwind.plans import (
    anomalies,
    anomalies_sql,
    funding,
    funding_sql,
    payers,
    payers_sql,
    physicians,
    physicians_sql,
    products,
    products_sql,
    profiles,
    profiles_sql,
    research,
    research_sql,
    temperatures,
    temperatures_sql,
)
from ledgerwind.recipes import (
    files,
    files_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    values,
    values_sql,
)
from ledgerwind.streaming import (
    cross_check,
    jumps,
    jumps_sql,
    ledgers,
    ledgers_sql,
    records,
    records_sql,
    weather,
    weather_sql,
)

SQL_CASES = [
    (funding.payer_specialty_funding_merged, funding_sql.PAYER_SPECIALTY_FUNDING),
    (funding.concentrated_hospital_funding, funding_sql.CONCENTRATED_HOSPITAL_FUNDING),
    (funding.top_specialty_state_year, funding_sql.TOP_SPECIALTY_STATE_YEAR),
    (funding.payer_specialty_funding_year, funding_sql.PAYER_SPECIALTY_FUNDING_YEAR),
    (funding.payer_hospital_funding_year, funding_sql.PAYER_HOSPITAL_FUNDING_YEAR),
    (funding.top_specialty_state_union, funding_sql.TOP_SPECIALTY_STATE),
    (funding.payer_specialty_funding_union, funding_sql.PAYER_SPECIALTY_FUNDING),
    (funding.payer_hospital_funding_union, funding_sql.PAYER_HOSPITAL_FUNDING),
    (funding.combined_specialty_funding, funding_sql.COMBINED_SPECIALTY_FUNDING),
    (funding.research_team_funding, funding_sql.RESEARCH_TEAM_FUNDING),
    (funding.research_specialty_by_year, funding_sql.RESEARCH_SPECIALTY_BY_YEAR),
    (funding.monthly_share_of_year, funding_sql.MONTHLY_SHARE_OF_YEAR),
    (funding.hospital_funding_outer, funding_sql.HOSPITAL_FUNDING_OUTER),
    (configured.ingest_general_csv, configured_sql.LOADED_GENERAL),
    (configured.ingest_research_csv, configured_sql.LOADED_RESEARCH),
    (configured.ingest_csv_flat, configured_sql.LENIENTLY_LOADED_GENERAL),
    (configured.ingest_csv_configured, configured_sql.RESEARCH_WITH_FLOAT_AMOUNTS),
    (configured.csv_to_combined_funding, configured_sql.LOADED_COMBINED_FUNDING),
    (inferred.ingest_csv_inferred, inferred_sql.CONVERTED_GENERAL),
    (incremental.ingest_new_files, configured_sql.LOADED_GENERAL),
    (rejoin.rejoin_split_records, rejoin_sql.REJOINED_RECORDS),
    (exports.append_with_header_names, exports_sql.APPENDED_VALUE_RANGES),
    (audits.validate_csv_lines, audits_sql.FAILING_LINES),
    (quarantine.reprocess_rejected_lines, quarantine_sql.REPROCESSED_LINES),
    (audits.audit_date_repairs, audits_sql.DATE_OUTCOMES),
    (audits.infer_csv_types, audits_sql.FIELD_TYPES),
    (physicians.physician_directory, physicians_sql.PHYSICIAN_DIRECTORY),
    (physicians.physician_funding_profile, physicians_sql.FUNDING_PROFILES),
    (physicians.top_physicians_per_payer, physicians_sql.BEST_PAID_PHYSICIANS),
    (physicians.physician_trailing_funding, physicians_sql.TRAILING_FUNDING),
    (physicians.specialty_funding_rollup, physicians_sql.SPECIALTY_ROLLUP),
    (payers.payer_year_over_year, payers_sql.YEAR_OVER_YEAR),
    (payers.payer_concentration, payers_sql.CONCENTRATION),
    (payers.payer_families, payers_sql.FAMILIES),
    (payers.payer_physician_overlap, payers_sql.SHARED_PHYSICIANS),
    (products.normalize_product_slots, products_sql.PRODUCT_SLOTS),
    (products.product_funding, products_sql.PRODUCT_FUNDING),
    (products.product_bundles, products_sql.BUNDLES),
    (research.investigator_funding, research_sql.INVESTIGATOR_FUNDING),
    (research.study_funding_summary, research_sql.STUDY_SUMMARIES),
    (research.sponsor_payments_to_investigators, research_sql.SPONSOR_PAYMENTS),
    (research.investigator_networks, research_sql.NETWORKS),
    (research.investigator_influence, research_sql.INFLUENCE),
    (profiles.merged_layout_profile, profiles_sql.LAYOUT_PROFILE),
    (anomalies.double_reported_payments, anomalies_sql.DOUBLE_REPORTS),
    (anomalies.match_reversals, anomalies_sql.REVERSALS),
    (anomalies.payment_outliers, anomalies_sql.OUTLIERS),
    (versions.latest_record_versions, versions_sql.LATEST_VERSIONS),
    (versions.record_version_history, versions_sql.VERSION_HISTORY),
    (versions.refresh_field_changes, versions_sql.FIELD_CHANGES),
    (versions.funding_restatements, versions_sql.RESTATEMENTS),
    (refresh.upsert_general_refresh, refresh_sql.MERGED_PAYMENTS),
    (refresh.refresh_funding_totals, refresh_sql.TOTALS_BEFORE_AND_AFTER),
    (archived.archive_to_research_funding, archived_sql.STORED_AND_ADDED_FUNDING),
    (partitions.reload_program_year, partitions_sql.YEARS_AFTER_RELOAD),
    (partitions.compact_stream_archive, partitions_sql.ARCHIVE_HOURS),
    (records.publish_lines, records_sql.PUBLISHED_LINES),
    (records.stream_csv_to_json, records_sql.TYPED_MESSAGES),
    (records.stream_archive_orc, records_sql.ARCHIVED_MESSAGES),
    (records.csv_replay_to_archive, records_sql.ARCHIVED_LINES),
    (ledgers.stream_payer_totals, ledgers_sql.PAYER_TOTALS),
    (ledgers.stream_topic_health, ledgers_sql.TOPIC_HEALTH),
    (ledgers.stream_upsert_records, ledgers_sql.LATEST_RECORDS),
    (ledgers.stream_drop_redeliveries, ledgers_sql.DEDUPLICATED_MESSAGES),
    (ledgers.stream_flag_against_history, ledgers_sql.HISTORY_FLAGS),
    (weather.shape_observations, weather_sql.OBSERVATIONS),
    (weather.stream_hourly_average, weather_sql.HOURLY_AVERAGES),
    (weather.stream_hourly_average_resumed, weather_sql.HOURLY_AVERAGES_DAILY_REPLAY),
    (weather.responses_to_hourly_average, weather_sql.HOURLY_RESPONSE_AVERAGES),
    (weather.stream_sliding_temperature, weather_sql.SLIDING_WINDOW_STATS),
    (weather.stream_feed_sessions, weather_sql.FEED_SESSIONS),
    (cross_check.stream_cross_check_feeds, weather_sql.FEED_COMPARISON),
    (jumps.stream_temperature_jumps, jumps_sql.JUMPS),
    (temperatures.daily_temperature_summary, temperatures_sql.DAILY_SUMMARY),
    (temperatures.hourly_temperature_filled, temperatures_sql.RESAMPLED_HOURS),
    (temperatures.reading_lateness, temperatures_sql.LATENESS),
    (temperatures.feeder_clock_errors, temperatures_sql.CLOCK_ERRORS),
    (files.csv_with_inferred_types, files_sql.RESEARCH_FIELDS_AS_TEXT),
    (files.text_files_by_line, files_sql.GENERAL_TEXT),
    (files.flat_and_partitioned_roots, files_sql.RESEARCH_PAYMENTS),
    (files.layouts_with_merged_schema, files_sql.MERGED_GENERAL),
    (files.append_to_flat_dataset, files_sql.MERGED_RESEARCH),
    (files.append_by_year, files_sql.MERGED_RESEARCH),
    (files.rewrite_as_even_files, files_sql.NEWER_GENERAL),
    (files.report_in_one_json_file, files_sql.STATE_FUNDING),
    (tables.payment_extract, tables_sql.PAYMENT_EXTRACT),
    (tables.payments_of_one_year, tables_sql.PAYMENTS_OF_ONE_YEAR),
    (tables.physicians_over_threshold, tables_sql.PHYSICIANS_OVER_THRESHOLD),
    (tables.months_beside_totals, tables_sql.MONTHLY_FUNDING_WITH_TOTALS),
    (tables.general_beside_research, tables_sql.GENERAL_AND_RESEARCH_TOTALS),
    (tables.years_joined_side_by_side, tables_sql.YEARLY_TOTALS_JOINED),
    (tables.funding_by_nature, tables_sql.FUNDING_BY_NATURE),
    (tables.funding_by_month, tables_sql.FUNDING_BY_MONTH),
    (tables.mean_temperatures, tables_sql.MEAN_TEMPERATURES),
    (tables.yearly_shares_of_state, tables_sql.YEARLY_SHARES_OF_STATE),
    (tables.payer_years_pivoted, tables_sql.PAYER_YEARS_PIVOTED),
    (tables.best_funded_hospitals, tables_sql.BEST_FUNDED_HOSPITALS),
    (tables.all_payments, tables_sql.ALL_PAYMENTS),
    (tables.research_share, tables_sql.RESEARCH_SHARE),
    (values.lines_without_headers, values_sql.LINES_WITHOUT_HEADERS),
    (values.typed_csv_messages, values_sql.TYPED_CSV_MESSAGES),
    (values.empty_fields, values_sql.EMPTY_FIELDS),
    (values.weather_members, values_sql.WEATHER_JSON_FIELDS),
    (values.dates_in_two_formats, values_sql.DATES_IN_TWO_FORMATS),
    (values.repaired_dates, values_sql.REPAIRED_DATES),
    (values.local_broker_times, values_sql.LOCAL_BROKER_TIMES),
    (values.event_times, values_sql.EVENT_TIMES),
    (values.numbers_from_bytes, values_sql.NUMBERS_FROM_BYTES),
    (values.payments_as_json, values_sql.PAYMENTS_AS_JSON),
    (values.typed_json_messages, values_sql.TYPED_JSON_MESSAGES),
    (streams.subscribe_to_topic, streams_sql.WEATHER_MESSAGES),
    (streams.publish_stored_records, streams_sql.PUBLISHED_RECORDS),
    (streams.raw_lines_to_orc, streams_sql.LINES_BY_MINUTE),
    (streams.readings_to_json, streams_sql.READINGS_BY_DAY),
    (streams.load_batch_by_batch, streams_sql.LOADED_MESSAGES),
    (streams.readings_in_time, streams_sql.ON_TIME_READINGS),
    (streams.hourly_traffic, streams_sql.HOURLY_TRAFFIC),
    (streams.copy_across_restarts, streams_sql.CSV_TOPIC_LINES),
]
