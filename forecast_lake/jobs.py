"""Every job by name.

A job takes a session and the folder of a lake, and returns its result. One that writes tables also
takes ``out``, the folder that keeps them; without it they go to a new folder in the shared space.
"""

from __future__ import annotations

from forecast_lake.models import climates, corrections, gusts
from forecast_lake.plans import (
    crawl,
    daily,
    deliveries,
    dimensions,
    extract,
    layout,
    load,
    recovery,
    retries,
    scrape,
    star,
    tasks,
    transform,
    upkeep,
)
from forecast_lake.reports import (
    places,
    profiles,
    requests,
    runs,
    series,
    sketches,
    summaries,
)
from forecast_lake.streaming import appends, barrier, forecasts, monitors

JOBS = {
    job.__name__: job
    for job in (
        daily.daily_load_first_country,
        daily.daily_load_thirty_countries,
        daily.daily_load_continent,
        daily.daily_load_wide,
        daily.daily_load_rejects,
        recovery.daily_load_resume,
        recovery.daily_load_no_catchup,
        recovery.retry_continent_branch,
        crawl.live_daily_crawl,
        crawl.fetch_and_land,
        crawl.request_plan,
        retries.resend_failed_requests,
        tasks.chain_tasks_by_files,
        tasks.extend_history,
        scrape.scrape_city_directory,
        scrape.scrape_routed_directory,
        scrape.country_index_rows,
        scrape.city_page_rows,
        extract.extract_city_forecasts,
        extract.extract_by_continent,
        extract.flatten_narrow,
        extract.flatten_wide,
        extract.payload_validation,
        extract.salvage_wide_rejects,
        transform.transform_basic_columns,
        transform.transform_add_continent,
        transform.merge_continent_files,
        load.load_relational_table,
        load.bulk_load_skip_file,
        load.bulk_load_skip_rows,
        load.bulk_load_report,
        load.unify_table_versions,
        deliveries.load_batches_once,
        upkeep.export_by_continent,
        upkeep.upsert_current_forecast,
        upkeep.compact_history,
        upkeep.retag_continents,
        upkeep.history_quarantine,
        layout.arrange_lake,
        star.publish_star_schema,
        dimensions.country_lookup_files,
        dimensions.city_dimension,
        dimensions.city_population_versions,
        runs.run_failure_report,
        runs.run_funnel,
        runs.routing_audit,
        runs.wrong_country_answers,
        runs.continent_conflicts,
        runs.load_reconciliation,
        requests.payload_key_census,
        requests.retry_backlog,
        requests.request_rate_audit,
        profiles.csv_type_inference,
        profiles.history_profile,
        summaries.city_daily_summary,
        summaries.continent_rollup,
        summaries.population_weighted_temperature,
        summaries.extreme_cities,
        summaries.revision_by_lead,
        summaries.wind_rose,
        series.forecast_gaps,
        series.forecast_as_of,
        series.heat_and_frost_spells,
        series.hourly_resample,
        places.nearest_cities,
        places.city_alias_groups,
        places.rain_regions,
        sketches.approx_temperature_quantiles,
        sketches.approx_distinct_coverage,
        sketches.approx_frequent_names,
        appends.stream_incremental_append,
        appends.stream_staged_load,
        barrier.stream_branch_barrier,
        forecasts.stream_current_forecast,
        forecasts.stream_revision_alerts,
        monitors.stream_request_health,
        monitors.stream_listing_answers,
        climates.climate_clusters,
        gusts.gust_imputation,
        corrections.temperature_correction,
        corrections.rain_calibration,
    )
}
