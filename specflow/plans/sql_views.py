"""Reference SQL (DuckDB dialect) for the views the reports build on.

Tests run these statements over the same Parquet tables, registered as views
under their names, and compare their rows with the Spark jobs' rows.  They
restate what a job returns in plain SQL; they are not used by the jobs.
"""

from __future__ import annotations


def instant_sql(column: str) -> str:
    """UTC timestamp of an API datetime text ``yyyy-MM-ddTHH:mm:ss.SSS+HHMM``."""
    sign = f"CASE WHEN substr({column}, 24, 1) = '-' THEN -1 ELSE 1 END"
    minutes = f"(CAST(substr({column}, 25, 2) AS INT) * 60 + CAST(substr({column}, 27, 2) AS INT))"
    return (
        f"(CAST(replace(substr({column}, 1, 23), 'T', ' ') AS TIMESTAMP) - to_minutes(CAST({sign} * {minutes} AS BIGINT)))"
    )


CONTACT_VERSIONS = f"""contact_versions AS (
    SELECT *, {instant_sql('LastModifiedDate')} AS modified_at FROM contact_records
)"""

CURRENT_CONTACTS = f"""{CONTACT_VERSIONS},
current_contacts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, batch_id DESC NULLS LAST, fetched_at DESC NULLS LAST
        ) AS rn FROM contact_versions
    ) WHERE rn = 1
),
live_contacts AS (SELECT * FROM current_contacts WHERE NOT coalesce(IsDeleted, false))"""

ACCOUNT_JSON = (
    '{"records":[{"Id":"VARCHAR","Name":"VARCHAR","ParentId":"VARCHAR","Industry":"VARCHAR","Type":"VARCHAR",'
    '"AnnualRevenue":"DOUBLE","NumberOfEmployees":"BIGINT","BillingAddress":{"street":"VARCHAR","city":"VARCHAR",'
    '"state":"VARCHAR","postalCode":"VARCHAR","country":"VARCHAR"},"CreatedDate":"VARCHAR",'
    '"LastModifiedDate":"VARCHAR","IsDeleted":"BOOLEAN"}]}'
)
OPPORTUNITY_JSON = (
    '{"records":[{"Id":"VARCHAR","AccountId":"VARCHAR","Name":"VARCHAR","StageName":"VARCHAR","Amount":"DOUBLE",'
    '"Probability":"DOUBLE","CloseDate":"VARCHAR","IsClosed":"BOOLEAN","IsWon":"BOOLEAN","LeadSource":"VARCHAR",'
    '"Type":"VARCHAR","CreatedDate":"VARCHAR","LastModifiedDate":"VARCHAR","IsDeleted":"BOOLEAN"}]}'
)


def page_records_sql(name: str, object_name: str, layout: str, pages: str = "response_pages") -> str:
    """CTE ``name``: the records of readable pages of one object, with position and UTC instant."""
    return f"""{name} AS (
    SELECT page_id, requested_at, CAST(position - 1 AS INT) AS position, unnest(r),
           {instant_sql('r.LastModifiedDate')} AS modified_at
    FROM (
        SELECT page_id, requested_at, unnest(j.records) AS r, generate_subscripts(j.records, 1) AS position
        FROM (
            SELECT page_id, requested_at, json_transform(body, '{layout}') AS j
            FROM {pages} WHERE object_name = '{object_name}' AND json_valid(body)
        )
    )
)"""


def latest_records_sql(name: str, source: str) -> str:
    """CTE ``name``: the current record per Id among ``source``."""
    return f"""{name} AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, requested_at DESC NULLS LAST, page_id DESC NULLS LAST
        ) AS rn FROM {source}
    ) WHERE rn = 1
)"""


CURRENT_ACCOUNTS = f"""{page_records_sql('account_records', 'Account', ACCOUNT_JSON)},
{latest_records_sql('current_accounts', 'account_records')},
live_accounts AS (SELECT * FROM current_accounts WHERE NOT coalesce(IsDeleted, false))"""

CURRENT_OPPORTUNITIES = f"""{page_records_sql('opportunity_records', 'Opportunity', OPPORTUNITY_JSON)},
{latest_records_sql('current_opportunities', 'opportunity_records')},
live_opportunities AS (
    SELECT *, TRY_CAST(CloseDate AS DATE) AS close_date FROM current_opportunities WHERE NOT coalesce(IsDeleted, false)
)"""

CURRENT_PRODUCTS = f"""current_products AS (
    SELECT * EXCLUDE (rn, modified_at) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY Id ORDER BY modified_at DESC NULLS LAST, CreatedDate DESC NULLS LAST
        ) AS rn FROM (SELECT *, {instant_sql('LastModifiedDate')} AS modified_at FROM product_records)
    ) WHERE rn = 1
)"""

# Spec files parsed in SQL: one row per readable ``.json`` spec.
PARSED_SPECS = r"""spec_bodies AS (
    SELECT spec_file, json_valid(body) AS valid, CASE WHEN json_valid(body) THEN body END AS json_body
    FROM table_specs WHERE spec_file LIKE '%.json'
),
parsed_raw AS (
    SELECT spec_file,
           json_extract_string(json_body, '$.sfdc_connection') AS connection,
           CASE WHEN trim(coalesce(json_extract_string(json_body, '$.soql_query'), '')) <> ''
                THEN json_extract_string(json_body, '$.soql_query') END AS query,
           nullif(trim(coalesce(json_extract_string(json_body, '$.src_table'), '')), '') AS src_table,
           json_extract_string(json_body, '$.src_columns[*]') AS src_columns,
           json_extract_string(json_body, '$.tgt_table') AS target,
           coalesce(json_extract(json_body, '$.columns_map'), '{}') AS columns_map
    FROM spec_bodies WHERE valid
),
parsed_specs AS (
    SELECT *,
           CASE WHEN query IS NOT NULL
                THEN nullif(regexp_extract(query, '(?i)\bfrom\s+([A-Za-z_][A-Za-z0-9_]*)', 1), '')
                ELSE src_table END AS object_name,
           CASE WHEN query IS NOT NULL
                THEN list_transform(string_split(regexp_extract(query, '(?is)^\s*select\s+(.*?)\s+from\s', 1), ','), lambda x: trim(x))
                ELSE coalesce(src_columns, []) END AS source_columns
    FROM parsed_raw
),
spec_columns AS (
    SELECT spec_file, CAST(position AS INT) AS position, source_name,
           coalesce(json_extract_string(columns_map, '$."' || list_filter(json_keys(columns_map), lambda k: lower(k) = lower(source_name))[1] || '"'),
                    source_name) AS final_name
    FROM (
        SELECT spec_file, columns_map, unnest(source_columns) AS source_name, generate_subscripts(source_columns, 1) AS position
        FROM parsed_specs
    )
)"""
