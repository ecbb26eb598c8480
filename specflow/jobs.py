"""Named jobs: every report and ingestion job of specflow, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from specflow.plans import (
    accounts, catalog, contacts, described, exports, history, ingest, keyed, monitoring, opportunities, privacy,
    products, sales, specs, staff, upsert,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "latest_account_versions": accounts.latest_account_versions,
    "latest_opportunity_versions": opportunities.latest_opportunity_versions,
    "latest_contact_versions": contacts.latest_contact_versions,
    "contacts_per_account": contacts.contacts_per_account,
    "account_contact_enrichment": accounts.account_contact_enrichment,
    "orphan_contact_references": accounts.orphan_contact_references,
    "accounts_without_contacts": accounts.accounts_without_contacts,
    "products_without_family": products.products_without_family,
    "family_product_counts": products.family_product_counts,
    "account_opportunity_summary": accounts.account_opportunity_summary,
    "opportunity_open_by_stage_month": opportunities.open_by_stage_month,
    "opportunity_win_rate_by_source": opportunities.win_rate_by_source,
    "opportunity_stage_transitions": opportunities.stage_transitions,
    "opportunity_stage_durations": opportunities.stage_durations,
    "opportunity_win_model": opportunities.opportunity_win_model,
    "top_rows_by_order": opportunities.top_by_amount,
    "won_bookings_by_industry_month": opportunities.won_bookings_by_industry_month,
    "account_ultimate_parent": accounts.account_ultimate_parent,
    "account_hierarchy_revenue": accounts.account_hierarchy_revenue,
    "contact_email_duplicates": contacts.contact_email_duplicates,
    "contact_entity_resolution": contacts.contact_entity_resolution,
    "top_accounts_by_contacts": contacts.top_accounts_by_contacts,
    "null_safe_length": contacts.null_safe_assistant_length,
    "prefix_text": contacts.prefixed_account_ids,
    "approx_distinct_emails": contacts.approx_distinct_emails,
    "approx_score_quantiles": contacts.approx_score_quantiles,
    "approx_heavy_accounts": contacts.approx_heavy_accounts,
    "family_name_collisions": products.family_name_collisions,
    "product_family_lookup": products.product_family_lookup,
    "extract_object_filtered": ingest.extract_object_filtered,
    "extract_by_query_text": ingest.extract_by_query_text,
    "filter_published_equals": ingest.filter_published_equals,
    "preview_extract": ingest.preview_extract,
    "ingest_spec_to_view": ingest.ingest_spec_to_view,
    "ingest_spec_to_warehouse": ingest.ingest_spec_to_warehouse,
    "ingest_spec_folder": ingest.ingest_spec_folder,
    "ingest_folder_to_warehouse": ingest.ingest_folder_to_warehouse,
    "extract_changed_since": ingest.extract_changed_since,
    "load_described_objects": described.load_described_objects,
    "opportunity_account_star": sales.opportunity_account_star,
    "opportunity_visits_while_open": sales.opportunity_visits_while_open,
    "keyed_object_refresh": keyed.keyed_object_refresh,
    "contact_field_history": history.contact_field_history,
    "contact_masked_copy": privacy.contact_masked_copy,
    "purge_deleted_from_pages": privacy.purge_deleted_from_pages,
    "validate_spec_folder": specs.validate_spec_folder,
    "spec_output_columns": specs.spec_output_columns,
    "spec_field_coverage": specs.spec_field_coverage,
    "field_catalog_drift": catalog.field_catalog_drift,
    "map_field_types": catalog.map_field_types,
    "cast_extract_to_types": catalog.cast_extract_to_types,
    "contact_as_of_snapshot": history.contact_as_of_snapshot,
    "contact_scd2_history": history.contact_scd2_history,
    "snapshot_change_capture": history.snapshot_change_capture,
    "late_arrival_report": history.late_arrival_report,
    "batch_delivery_stats": history.batch_delivery_stats,
    "daily_contact_changes": history.daily_contact_changes,
    "contact_column_profile": history.contact_column_profile,
    "staff_table_reload": staff.staff_table_reload,
    "staff_name_listing": staff.staff_name_listing,
    "staff_bad_lines": staff.staff_bad_lines,
    "staff_repeated_ids": staff.staff_repeated_ids,
    "staff_file_line_count": staff.staff_file_line_count,
    "export_json_append": exports.export_json_append,
    "export_csv_text": exports.export_csv_text,
    "load_jdbc_table": exports.load_jdbc_table,
    "contact_enriched_export": exports.contact_enriched_export,
    "save_mapped_field_catalog": exports.save_mapped_field_catalog,
    "flatten_response_pages": exports.flatten_response_pages,
    "contact_upsert_merge": upsert.contact_upsert_merge,
    "page_result_completeness": monitoring.page_result_completeness,
    "contact_field_fill_by_batch": monitoring.contact_field_fill_by_batch,
    "contact_account_moves": monitoring.contact_account_moves,
    "industry_spelling_variants": monitoring.industry_spelling_variants,
    "opportunity_pipeline_as_of": opportunities.opportunity_pipeline_as_of,
    "account_change_capture": accounts.account_change_capture,
}
