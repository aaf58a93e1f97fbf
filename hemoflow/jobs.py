"""Entry points: one function per job, each taking a session and the folder
that holds the raw tables, and returning the job's result as a DataFrame.

These are what a scheduler or notebook calls; the modules they wrap take
DataFrames and can be composed freely.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hemoflow.operators import (analytics, curation, distribution, graph, late_results, lookups, marts,
                                patterns, quality, ranges, report_texts, reports, results, staging, suggest)
from hemoflow.plans import (feeds, learned_mappings, lookup_store, nightly, period_summaries, refresh,
                            validated_load, views)
from hemoflow.sources.store import dataset_store
from hemoflow.streaming import jobs as streams
from hemoflow.streaming.runner import stream_table
from hemoflow.sources.tables import read_tables

# Run time used by jobs that stamp rows, so reruns are reproducible.
RUN_TIME = "2027-01-10 00:00:00"

# First and last months of the spans that are reported: all years, some, and one month.
REPORTED_SPANS = [(date(2016, 1, 1), date(2026, 12, 1)), (date(2018, 11, 1), date(2023, 2, 1)),
                  (date(2020, 3, 1), date(2020, 3, 1))]


def stg_users(spark: SparkSession, path: str) -> DataFrame:
    """Active accounts without the password hash and deletion time."""
    return staging.stg_users(read_tables(spark, path).users)


def stg_blood_tests(spark: SparkSession, path: str) -> DataFrame:
    """Processed, live reports without raw text, storage path and audit columns."""
    return staging.stg_blood_tests(read_tables(spark, path).blood_tests)


def stg_biomarkers(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct result with ``value_display``, the operator followed by the number (see
    :func:`value_display`)."""
    return staging.stg_biomarkers(read_tables(spark, path).biomarkers)


def value_display_with_text(spark: SparkSession, path: str) -> DataFrame:
    """Staged results whose display falls back to the text result when there is no number."""
    return staging.value_display_with_text(read_tables(spark, path).biomarkers)


def stg_biomarker_types(spark: SparkSession, path: str) -> DataFrame:
    """The whole catalog without its audit columns."""
    return staging.stg_biomarker_types(read_tables(spark, path).biomarker_types)


def int_biomarker_results(spark: SparkSession, path: str) -> DataFrame:
    """Visible results enriched with report, account and catalog details and a three-way status
    label from the lab flag."""
    return results.int_biomarker_results(read_tables(spark, path))


def biomarker_trends(spark: SparkSession, path: str) -> DataFrame:
    """Denormalised results of live accounts on live reports of any status, for charting."""
    return results.biomarker_trends(read_tables(spark, path))


def user_latest_tests(spark: SparkSession, path: str) -> DataFrame:
    """Each user's newest live report (latest draw date, then highest report id), whatever its
    status."""
    return results.user_latest_tests(read_tables(spark, path).blood_tests)


def user_test_history(spark: SparkSession, path: str) -> DataFrame:
    """Each user's live reports numbered 1 (newest) to n, by draw date then report id."""
    return results.user_test_history(read_tables(spark, path).blood_tests)


def recent_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The hundred most recently uploaded reports, NULL upload times last."""
    return results.recent_uploads(read_tables(spark, path).blood_tests, 100)


def mart_biomarker_trends(spark: SparkSession, path: str) -> DataFrame:
    """Each numeric visible result with the previous reading of its series, the change since then
    and its position counted from the newest."""
    return marts.mart_biomarker_trends(read_tables(spark, path))


def mart_biomarker_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Per user, type and unit."""
    return marts.mart_biomarker_statistics(read_tables(spark, path))


def mart_user_health_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per visible user."""
    return marts.mart_user_health_summary(read_tables(spark, path))


def latest_biomarker_values(spark: SparkSession, path: str) -> DataFrame:
    """Each series' newest reading with its previous value, change and the series length."""
    return marts.latest_biomarker_values(read_tables(spark, path))


def lab_biomarker_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Per lab, type and unit (all exact, NULL its own group)."""
    return analytics.lab_biomarker_statistics(read_tables(spark, path))


def monthly_biomarker_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Per type, unit and calendar month of the draw."""
    return analytics.monthly_biomarker_statistics(read_tables(spark, path))


def unit_variants_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Per type, each unit spelling used by any result, how often, and whether it is exactly the
    catalog's unit."""
    return analytics.unit_variants_by_type(read_tables(spark, path))


def abnormal_rate_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Per type, visible results flagged below and above normal."""
    return analytics.abnormal_rate_by_type(read_tables(spark, path))


def consecutive_abnormal_runs(spark: SparkSession, path: str) -> DataFrame:
    """Maximal stretches of consecutive readings in a series flagged on the same side of normal, at
    least three long."""
    return analytics.consecutive_abnormal_runs(read_tables(spark, path))


def test_interval_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Per active user with two or more distinct draw days."""
    return analytics.test_interval_statistics(read_tables(spark, path))


def upload_delay_by_lab(spark: SparkSession, path: str) -> DataFrame:
    """Per lab."""
    return analytics.upload_delay_by_lab(read_tables(spark, path))


def status_backlog_by_lab(spark: SparkSession, path: str) -> DataFrame:
    """Per lab and status of live reports."""
    return analytics.status_backlog_by_lab(read_tables(spark, path))


def duplicate_results(spark: SparkSession, path: str) -> DataFrame:
    """Results recorded more than once on one report under different ids with the same value (NULL
    equal to NULL)."""
    return analytics.duplicate_results(read_tables(spark, path))


def catalog_usage(spark: SparkSession, path: str) -> DataFrame:
    """Per catalog type, used or not."""
    return analytics.catalog_usage(read_tables(spark, path))


def rolling_90_day_mean(spark: SparkSession, path: str) -> DataFrame:
    """For each numeric reading, the count and mean of its series' readings drawn in the ninety
    days up to and including its draw day."""
    return analytics.rolling_90_day_mean(read_tables(spark, path))


def series_linear_trend(spark: SparkSession, path: str) -> DataFrame:
    """Least-squares slope of value on draw day per user, type and unit, in units per year, with
    the fitted value at the first draw day."""
    return analytics.series_linear_trend(read_tables(spark, path))


def lab_name_variants(spark: SparkSession, path: str) -> DataFrame:
    """Spellings of each lab's name grouped under a canonical form (trimmed, inner white space
    collapsed, lower-cased)."""
    return analytics.lab_name_variants(read_tables(spark, path))


def approx_distinct_users_by_type_month(spark: SparkSession, path: str) -> DataFrame:
    """Per type and draw month."""
    return analytics.approx_distinct_users_by_type_month(read_tables(spark, path))


def reference_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Exact 2.5th, 50th and 97.5th percentiles of numeric visible results per type and unit, for
    groups with at least 120 results."""
    return distribution.reference_intervals(read_tables(spark, path))


def approx_reference_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Estimated 2.5th, 50th and 97.5th percentiles of numeric visible results per type and unit,
    for groups of 20 or more, with rank error within 1% of n."""
    return distribution.approx_reference_intervals(read_tables(spark, path))


def learned_flag_thresholds(spark: SparkSession, path: str) -> DataFrame:
    """Per type and unit, the low and high cutoffs that best reproduce the labs' own flags, with
    the agreement they achieve."""
    return distribution.learned_flag_thresholds(read_tables(spark, path))


def check_unique_keys(spark: SparkSession, path: str) -> DataFrame:
    """Key values that occur more than once where the schema declares them unique."""
    return quality.check_unique_keys(read_tables(spark, path))


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    """(table, column, row key) for each NULL in a required column."""
    return quality.check_not_null(read_tables(spark, path))


def check_relationships(spark: SparkSession, path: str) -> DataFrame:
    """References to reports, accounts or catalog types that do not exist."""
    return quality.check_relationships(read_tables(spark, path))


def check_accepted_values(spark: SparkSession, path: str) -> DataFrame:
    """Genders and report statuses outside their declared lists."""
    return quality.check_accepted(read_tables(spark, path))


def check_result_codes_strict(spark: SparkSession, path: str) -> DataFrame:
    """Result operators and flags outside their intended lists."""
    return quality.check_result_codes(read_tables(spark, path).biomarkers, strict=True)


def check_confidence_range(spark: SparkSession, path: str) -> DataFrame:
    """Mappings whose confidence lies outside 0 to 1."""
    return quality.check_confidence_range(read_tables(spark, path))


def check_value_present(spark: SparkSession, path: str) -> DataFrame:
    """Results with neither a number nor a text (blank text counts as one)."""
    return quality.check_value_present(read_tables(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Text longer than its declared width once trailing spaces are cut."""
    return quality.check_lengths(read_tables(spark, path))


def check_decimal_fit(spark: SparkSession, path: str) -> DataFrame:
    """Extracted values that look numeric but cannot be stored with two decimals."""
    return quality.check_decimal_fit(read_tables(spark, path))


def source_test_report(spark: SparkSession, path: str) -> DataFrame:
    """Runs every declared source test and reports failures per test."""
    return quality.source_test_report(read_tables(spark, path))


def users_by_email(spark: SparkSession, path: str) -> DataFrame:
    """Accounts whose email equals a request's email exactly, soft-deleted ones included."""
    t = read_tables(spark, path)
    return lookups.users_by_email(t.users, t.erasure_requests)


def attach_loinc(spark: SparkSession, path: str) -> DataFrame:
    """Catalog details for lines carrying a printed standard code, matched exactly."""
    t = read_tables(spark, path)
    return lookups.attach_loinc(t)


def results_in_category(spark: SparkSession, path: str) -> DataFrame:
    """Distinct results whose type belongs to the lipid panel, with the type's display
    name."""
    t = read_tables(spark, path)
    return lookups.results_in_category(t, "Lipid Panel")


def biomarker_series(spark: SparkSession, path: str) -> DataFrame:
    """Charting rows (live accounts, live reports of any status) for types 1 and 45."""
    t = read_tables(spark, path)
    return lookups.biomarker_series(t, [1, 45])


def results_of_recent_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Results on the hundred most recently uploaded reports."""
    t = read_tables(spark, path)
    return lookups.results_of_recent_uploads(t, 100)


def match_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Each name paired with every type listing it exactly as an alias."""
    t = read_tables(spark, path)
    return lookups.match_aliases(t)


def match_mappings(spark: SparkSession, path: str) -> DataFrame:
    """Every learned mapping whose raw name equals a name exactly."""
    t = read_tables(spark, path)
    return lookups.match_mappings(t)


def unverified_mappings(spark: SparkSession, path: str) -> DataFrame:
    """The review queue."""
    t = read_tables(spark, path)
    return lookups.unverified_mappings(t)


def standardize_names(spark: SparkSession, path: str) -> DataFrame:
    """One catalog type per distinct name, or NULL."""
    t = read_tables(spark, path)
    return lookups.standardize_names(t)


def user_biomarker_series(spark: SparkSession, path: str) -> DataFrame:
    """Whole trend series (user, type) that contain a visible result on a report named in
    the change feed."""
    t = read_tables(spark, path)
    return lookups.user_biomarker_series(t, t.test_updates)


def ambiguous_raw_names(spark: SparkSession, path: str) -> DataFrame:
    """Raw names that mappings send to two or more distinct types."""
    t = read_tables(spark, path)
    return curation.ambiguous_raw_names(t)


def mapping_code_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Mappings whose copied code is set and differs from their type's catalog code (a NULL catalog
    code or a missing type also differ)."""
    t = read_tables(spark, path)
    return curation.mapping_code_mismatches(t)


def alias_collisions(spark: SparkSession, path: str) -> DataFrame:
    """Alias strings listed by two or more distinct catalog types."""
    t = read_tables(spark, path)
    return curation.alias_collisions(t)


def duplicate_user_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Accounts that probably belong to one person, grouped transitively."""
    t = read_tables(spark, path)
    return graph.duplicate_user_clusters(t)


def raw_name_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Connected groups of lab wordings and catalog types, linked by mappings (raw name to type)
    and aliases (alias to type)."""
    t = read_tables(spark, path)
    return graph.raw_name_clusters(t)


def backdated_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Live reports uploaded after a newer draw of the same user had already been uploaded, with
    ``newer_before``, how many such newer reports exist."""
    t = read_tables(spark, path)
    return reports.backdated_uploads(t)


def trends_as_of(spark: SparkSession, path: str) -> DataFrame:
    """The trends mart as it stood with only the reports uploaded and the results created at or
    before 2024-01-01 00:00:00."""
    t = read_tables(spark, path)
    return marts.trends_as_of(t, "2024-01-01 00:00:00")


def apply_test_updates(spark: SparkSession, path: str, now: str = RUN_TIME) -> DataFrame:
    """Merge the report change feed into ``blood_tests``."""
    store = dataset_store(spark, path, "apply_test_updates")
    return feeds.apply_test_updates(read_tables(spark, path), store, now)


def apply_erasure_requests(spark: SparkSession, path: str) -> DataFrame:
    """Remove the accounts named by erasure requests with all their reports and results, and report
    each request's outcome."""
    store = dataset_store(spark, path, "apply_erasure_requests")
    return feeds.apply_erasure_requests(read_tables(spark, path), store)


def retire_biomarker_types(spark: SparkSession, path: str) -> DataFrame:
    """Delete catalog types without a category in one all-or-nothing step."""
    store = dataset_store(spark, path, "retire_biomarker_types")
    return feeds.retire_biomarker_types(read_tables(spark, path), store)


def ingest_extracted_results(spark: SparkSession, path: str, now: str = RUN_TIME) -> DataFrame:
    """Load extracted report lines as results and set aside the rest."""
    store = dataset_store(spark, path, "ingest_extracted_results")
    return feeds.ingest_extracted_results(read_tables(spark, path), store, now)


def refresh_marts(spark: SparkSession, path: str) -> DataFrame:
    """Replace the three marts in full and report the rows each received."""
    store = dataset_store(spark, path, "refresh_marts")
    return refresh.refresh_marts(read_tables(spark, path), store)


def incremental_trends_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Bring the stored trends mart up to date, rewriting only the hash buckets that hold affected
    series."""
    store = dataset_store(spark, path, "incremental_trends_refresh")
    return refresh.incremental_trends_refresh(read_tables(spark, path), store)


def publish_views(spark: SparkSession, path: str) -> DataFrame:
    """Register the seven views and report the rows each yields now (the seven counts run as
    concurrent Spark jobs)."""
    return views.publish_views(spark, path)


def stream_user_summary(spark: SparkSession, path: str) -> DataFrame:
    """The per-user summary kept current as results arrive."""
    store = dataset_store(spark, path, "stream_user_summary")
    return streams.stream_user_summary(read_tables(spark, path),
                                       stream_table(spark, path, "biomarkers"), store)


def stream_latest_values(spark: SparkSession, path: str) -> DataFrame:
    """Each series' newest numeric reading by (draw date, report, result)."""
    store = dataset_store(spark, path, "stream_latest_values")
    return streams.stream_latest_values(read_tables(spark, path),
                                        stream_table(spark, path, "biomarkers"), store)


def stream_abnormal_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One alert per visible result flagged exactly high or low, however often it arrives."""
    store = dataset_store(spark, path, "stream_abnormal_alerts")
    return streams.stream_abnormal_alerts(read_tables(spark, path),
                                          stream_table(spark, path, "biomarkers"), store)


def stream_test_status(spark: SparkSession, path: str) -> DataFrame:
    """Current status, lab and deletion time of every changed, existing report."""
    store = dataset_store(spark, path, "stream_test_status")
    return streams.stream_test_status(read_tables(spark, path),
                                      stream_table(spark, path, "test_updates"), store)


def stream_daily_uploads_by_lab(spark: SparkSession, path: str) -> DataFrame:
    """Reports per lab and calendar day of upload, counted as they stream in."""
    store = dataset_store(spark, path, "stream_daily_uploads_by_lab")
    return streams.stream_daily_uploads_by_lab(read_tables(spark, path),
                                               stream_table(spark, path, "blood_tests"), store)


def stream_extracted_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Standardised results for extracted lines as they are read."""
    store = dataset_store(spark, path, "stream_extracted_ingest")
    return streams.stream_extracted_ingest(read_tables(spark, path),
                                           stream_table(spark, path, "extracted_results"), store)


def suggest_mappings(spark: SparkSession, path: str) -> DataFrame:
    """The review queue of proposed mappings."""
    return suggest.suggest_mappings(read_tables(spark, path))


def series_unit_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Series (user, type) whose numeric visible readings use more than one unit spelling."""
    return analytics.series_unit_conflicts(read_tables(spark, path))


def flag_spelling_report(spark: SparkSession, path: str) -> DataFrame:
    """Every flag spelling on visible results, how often it occurs, the label the marts give it,
    and whether it is one of the intended codes."""
    return analytics.flag_spelling_report(read_tables(spark, path))


def reprocessed_results(spark: SparkSession, path: str) -> DataFrame:
    """Distinct results created more than thirty days after their report was uploaded (re-read or
    reprocessed), with the delay."""
    return analytics.reprocessed_results(read_tables(spark, path))


def current_abnormal_readings(spark: SparkSession, path: str) -> DataFrame:
    """Series whose newest numeric reading the lab flagged exactly high or low."""
    return analytics.current_abnormal_readings(read_tables(spark, path))


def large_changes(spark: SparkSession, path: str) -> DataFrame:
    """Readings that moved by at least half of the previous value (in either
    direction) within a series of the same unit, for clinical review."""
    return analytics.large_changes(read_tables(spark, path))


def results_against_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Every numeric visible result labelled against published normal ranges, beside the label of
    the lab's own flag."""
    return ranges.results_against_ranges(read_tables(spark, path))


def trends_in_standard_units(spark: SparkSession, path: str) -> DataFrame:
    """Trends with every value converted to the catalog's unit, so changes never subtract across
    units."""
    return ranges.trends_in_standard_units(read_tables(spark, path))


def peer_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Where each user's latest readings stand among people of the same gender and age group."""
    return ranges.peer_percentiles(read_tables(spark, path))


def report_version_history(spark: SparkSession, path: str) -> DataFrame:
    """Every state that a report has had, with the time each was valid."""
    return reports.report_version_history(read_tables(spark, path))


def results_as_first_reported(spark: SparkSession, path: str) -> DataFrame:
    """Every result with its report's state when it was stored, and whether it shows now."""
    return reports.results_as_first_reported(read_tables(spark, path))


def mapping_suggestion_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """How often suggestions are right for verified names that they have not seen."""
    return suggest.mapping_suggestion_accuracy(read_tables(spark, path))


def late_result_impact(spark: SparkSession, path: str) -> DataFrame:
    """Per monthly refresh of the trends mart, the readings that came late and what they changed."""
    return late_results.late_result_impact(read_tables(spark, path))


def reprocess_report_texts(spark: SparkSession, path: str) -> DataFrame:
    """The result lines of every stored report text with the catalog type of their name."""
    return report_texts.reprocess_report_texts(read_tables(spark, path))


def load_validated_tables(spark: SparkSession, path: str) -> DataFrame:
    """Load the raw exports into tables that keep every declared rule; returns the refused rows."""
    store = dataset_store(spark, path, "load_validated_tables")
    return validated_load.load_validated_tables(read_tables(spark, path), store)


def learn_mappings(spark: SparkSession, path: str) -> DataFrame:
    """Learn name mappings from report lines that print a standard code."""
    store = dataset_store(spark, path, "learn_mappings")
    return learned_mappings.learn_mappings(read_tables(spark, path), store, RUN_TIME)


def publish_lookup_store(spark: SparkSession, path: str) -> DataFrame:
    """Store the joined results for fast lookups; returns what is stored for each year."""
    store = dataset_store(spark, path, "publish_lookup_store")
    return lookup_store.publish_lookup_store(read_tables(spark, path), store)


def nightly_update(spark: SparkSession, path: str) -> DataFrame:
    """Bring all tables and marts up to date in one run; returns the trends mart."""
    store = dataset_store(spark, path, "nightly_update")
    return nightly.nightly_update(read_tables(spark, path), store, RUN_TIME)


def statistics_over_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Statistics per type and unit over three spans of months, from stored monthly summaries."""
    store = dataset_store(spark, path, "statistics_over_any_period")
    return period_summaries.statistics_over_any_period(read_tables(spark, path), store, REPORTED_SPANS)


def abnormal_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Biomarkers that are often abnormal together on one report."""
    return patterns.abnormal_patterns(read_tables(spark, path))
