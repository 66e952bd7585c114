"""DuckDB reference SQL for the lake queries. Tests run it on the input tables and compare the results."""


def _json_string_sql(path: str) -> str:
    return f"if(json_type(doc, '$.{path}') = 'VARCHAR', doc ->> '$.{path}', NULL)"


_RECORDS_SQL = "SELECT *, try_cast(body AS JSON) AS doc FROM resource_lines"

LAKE_CURRENT_UPSERT = rf"""
    WITH records AS MATERIALIZED ({_RECORDS_SQL}),
         versions AS (SELECT *, {_json_string_sql("id")} AS resource_id, {_json_string_sql("meta.lastUpdated")} AS stamp FROM records)
    SELECT tenant_id, resource_type, resource_id, line_id, batch_id,
           CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(stamp AS TIMESTAMP) AT TIME ZONE 'UTC'
                WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
                THEN try_cast(stamp AS TIMESTAMPTZ) END AS last_updated,
           count(*) OVER resource AS version_count
    FROM versions
    WHERE resource_id != ''
    WINDOW resource AS (PARTITION BY tenant_id, resource_type, resource_id)
    QUALIFY row_number() OVER (resource ORDER BY last_updated DESC NULLS LAST, line_id DESC) = 1
"""

LAKE_TENANT_SQL = rf"""
    WITH records AS MATERIALIZED ({_RECORDS_SQL}),
         activity AS (
             SELECT *, resource_type = 'Encounter' AS is_visit,
                    left(if(is_visit, {_json_string_sql("period.start")}, {_json_string_sql("created")}), 7) AS year_month
             FROM records
             WHERE resource_type IN ('Encounter', 'Claim')
         )
    SELECT tenant_id, year_month, count(*) FILTER (is_visit) AS encounters,
           count(*) FILTER (is_visit AND (
               {_json_string_sql("class")} IN ('E', 'EMER') OR {_json_string_sql("class.code")} = 'EMER'
               OR {_json_string_sql("class.code")} = 'E' AND coalesce({_json_string_sql("class.system")}, '') = ''
           )) AS emergency_encounters,
           count(DISTINCT nullif({_json_string_sql("subject.reference")}, '')) FILTER (is_visit) AS patients_seen,
           count(*) FILTER (NOT is_visit) AS claims,
           round(coalesce(sum(try_cast(doc ->> '$.total.value' AS DOUBLE)) FILTER (
               NOT is_visit AND json_type(doc, '$.total.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           ), 0), 6) AS billed
    FROM activity
    WHERE regexp_full_match(year_month, '\d{{4}}-\d\d')
    GROUP BY tenant_id, year_month
"""
