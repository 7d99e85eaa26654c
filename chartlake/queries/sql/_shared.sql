-- Subqueries that statements select from by name.

-- name: clean_patient
SELECT *, @instant(fhir_last_updated) AS updated_at, [
    resource_id, resource_type, resource_version_id, fhir_last_updated, active::VARCHAR, gender, birth_date,
    family_name, given_name, full_name, phone, city, state, country, postal_code
] AS flat
FROM (
    SELECT @strip(COLUMNS('^(resource|fhir|gender|birth|family|given|full|phone|city|state|country|postal)')),
        active, raw_json, @utc(extraction_timestamp) AS extraction_timestamp
    FROM bronze_patient
)
WHERE resource_id <> ''

-- name: current_patient
SELECT * FROM clean_patient QUALIFY @is_newest(resource_id)

-- name: clean_encounter
SELECT *, @instant(fhir_last_updated) AS updated_at, [
    resource_id, resource_type, resource_version_id, fhir_last_updated, status, class_code, type_system,
    type_code, type_display, patient_id, patient_reference, period_start, period_end
] AS flat
FROM (
    SELECT @strip(COLUMNS('^(resource|fhir|status|class|type|patient|period)')),
        raw_json, @utc(extraction_timestamp) AS extraction_timestamp
    FROM bronze_encounter
)
WHERE resource_id <> ''

-- name: current_encounter
SELECT * FROM clean_encounter QUALIFY @is_newest(resource_id)

-- name: clean_observation
SELECT *, @instant(fhir_last_updated) AS updated_at, [
    resource_id, resource_type, resource_version_id, fhir_last_updated, status, code_system, code, code_display,
    patient_id, patient_reference, encounter_id, encounter_reference, effective_datetime, value, value_unit,
    value_type
] AS flat
FROM (
    SELECT @strip(COLUMNS('^(resource|fhir|status|code|patient|encounter|effective|value)')),
        raw_json, @utc(extraction_timestamp) AS extraction_timestamp
    FROM bronze_observation
)
WHERE resource_id <> ''

-- name: current_observation
SELECT * FROM clean_observation QUALIFY @is_newest(resource_id)

-- name: clean_condition
SELECT *, @instant(fhir_last_updated) AS updated_at, [
    resource_id, resource_type, resource_version_id, fhir_last_updated, clinical_status, verification_status,
    code_system, code, code_display, patient_id, patient_reference, encounter_id, encounter_reference,
    onset_datetime, recorded_date
] AS flat
FROM (
    SELECT @strip(COLUMNS('^(resource|fhir|clinical|verification|code|patient|encounter|onset|recorded)')),
        raw_json, @utc(extraction_timestamp) AS extraction_timestamp
    FROM bronze_condition
)
WHERE resource_id <> ''

-- name: current_condition
SELECT * FROM clean_condition QUALIFY @is_newest(resource_id)

-- name: resources
SELECT * FROM (VALUES ('Patient', 1), ('Encounter', 2), ('Observation', 3), ('Condition', 4)) t(resource, load_order)

-- name: all_bronze
SELECT 'Patient' AS resource, resource_id, raw_json, extraction_timestamp, api_call_timestamp FROM bronze_patient
UNION ALL SELECT 'Encounter' AS resource, resource_id, raw_json, extraction_timestamp, api_call_timestamp
    FROM bronze_encounter
UNION ALL SELECT 'Observation' AS resource, resource_id, raw_json, extraction_timestamp, api_call_timestamp
    FROM bronze_observation
UNION ALL SELECT 'Condition' AS resource, resource_id, raw_json, extraction_timestamp, api_call_timestamp
    FROM bronze_condition

-- name: all_clean
SELECT 'Patient' AS resource, resource_id, resource_version_id, flat, updated_at, extraction_timestamp, raw_json
    FROM clean_patient
UNION ALL SELECT 'Encounter' AS resource, resource_id, resource_version_id, flat, updated_at, extraction_timestamp,
    raw_json
    FROM clean_encounter
UNION ALL SELECT 'Observation' AS resource, resource_id, resource_version_id, flat, updated_at, extraction_timestamp,
    raw_json
    FROM clean_observation
UNION ALL SELECT 'Condition' AS resource, resource_id, resource_version_id, flat, updated_at, extraction_timestamp,
    raw_json
    FROM clean_condition

-- name: stored_versions
SELECT * REPLACE (
    @utc(effective_from) AS effective_from, @utc(effective_to) AS effective_to,
    @utc(extraction_timestamp) AS extraction_timestamp
), 'Patient' AS resource, @instant(update_text) AS updated_at, [
    resource_id, resource_type, resource_version_id, fhir_last_updated, active::VARCHAR, gender, birth_date,
    family_name, given_name, full_name, phone, city, state, country, postal_code
] AS flat
FROM (SELECT *, @strip(fhir_last_updated) AS update_text FROM patient_history)

-- name: landed_pages
SELECT * REPLACE (@utc(api_call_timestamp) AS api_call_timestamp, @utc(saved_timestamp) AS saved_timestamp),
    @utc(max(saved_timestamp) OVER (PARTITION BY resource, run_id)) AS batch_time,
    coalesce(json_array_length(bundle, '$.entry'), 0)::INT AS entry_count,
    @next_url(bundle) AS next_url
FROM (SELECT DISTINCT *, if(format = 'json', @object(body), NULL) AS bundle FROM raw_pages)

-- name: page_entries
SELECT *, document::VARCHAR AS raw_json, @scalar(document, '$.id') AS resource_id, resource AS resource_type,
    @scalar(document, '$.meta.versionId') AS resource_version_id,
    @text(document, '$.meta.lastUpdated') AS fhir_last_updated
FROM (
    SELECT *, if(len(json_keys(entry, '$.resource')) > 0, json_extract(entry, '$.resource'), entry) AS document
    FROM (
        SELECT * EXCLUDE (body, bundle), unnest(json_extract(bundle, '$.entry[*]')) AS entry,
            unnest(range(entry_count))::INT AS entry_no
        FROM landed_pages
    )
)

-- name: landed_patient
SELECT *,
    if(json_type(document, '$.active') = 'BOOLEAN', json_extract_string(document, '$.active') = 'true', NULL) AS active,
    @text(document, '$.gender') AS gender,
    @text(document, '$.birthDate') AS birth_date,
    @text(document, '$.name[0].family') AS family_name,
    list_transform(json_extract(document, '$.name[0].given[*]'), lambda part: @text(part, '$')) AS given_names,
    coalesce(array_to_string(given_names, ' '), '') AS given_name,
    concat_ws(' ', nullif(given_name, ''), nullif(family_name, '')) AS joined_name,
    nullif(@strip(joined_name), '') AS full_name,
    @text(document, '$.telecom[0].value') AS phone,
    @text(document, '$.address[0].city') AS city,
    @text(document, '$.address[0].state') AS state,
    @text(document, '$.address[0].country') AS country,
    @text(document, '$.address[0].postalCode') AS postal_code,
    [
        resource_id, resource_type, resource_version_id, fhir_last_updated, active::VARCHAR, gender, birth_date,
        family_name, given_name, full_name, phone, city, state, country, postal_code
    ] AS flat
FROM page_entries
WHERE resource = 'Patient' AND resource_id <> ''

-- name: landed_encounter
SELECT *,
    @text(document, '$.status') AS status,
    @text(document, '$.class.code') AS class_code,
    @text(document, '$.type[0].coding[0].system') AS type_system,
    @text(document, '$.type[0].coding[0].code') AS type_code,
    @display(document, '$.type[0]') AS type_display,
    @text(document, '$.subject.reference') AS patient_reference,
    @last_piece(patient_reference) AS patient_id,
    @text(document, '$.period.start') AS period_start,
    @text(document, '$.period.end') AS period_end,
    [
        resource_id, resource_type, resource_version_id, fhir_last_updated, status, class_code, type_system,
        type_code, type_display, patient_id, patient_reference, period_start, period_end
    ] AS flat
FROM page_entries
WHERE resource = 'Encounter' AND resource_id <> ''

-- name: landed_observation
SELECT *,
    @text(document, '$.status') AS status,
    @text(document, '$.code.coding[0].system') AS code_system,
    @text(document, '$.code.coding[0].code') AS code,
    @display(document, '$.code') AS code_display,
    @text(document, '$.subject.reference') AS patient_reference,
    @last_piece(patient_reference) AS patient_id,
    @text(document, '$.encounter.reference') AS encounter_reference,
    @last_piece(encounter_reference) AS encounter_id,
    coalesce(nullif(@text(document, '$.effectiveDateTime'), ''), @text(document, '$.effectivePeriod.start'))
        AS effective_datetime,
    @value(document) AS value,
    @text(document, '$.valueQuantity.unit') AS value_unit,
    @value_type(document) AS value_type,
    [
        resource_id, resource_type, resource_version_id, fhir_last_updated, status, code_system, code, code_display,
        patient_id, patient_reference, encounter_id, encounter_reference, effective_datetime, value, value_unit,
        value_type
    ] AS flat
FROM page_entries
WHERE resource = 'Observation' AND resource_id <> ''

-- name: landed_condition
SELECT *,
    @text(document, '$.clinicalStatus.coding[0].code') AS clinical_status,
    @text(document, '$.verificationStatus.coding[0].code') AS verification_status,
    @text(document, '$.code.coding[0].system') AS code_system,
    @text(document, '$.code.coding[0].code') AS code,
    @display(document, '$.code') AS code_display,
    @text(document, '$.subject.reference') AS patient_reference,
    @last_piece(patient_reference) AS patient_id,
    @text(document, '$.encounter.reference') AS encounter_reference,
    @last_piece(encounter_reference) AS encounter_id,
    coalesce(nullif(@text(document, '$.onsetDateTime'), ''), @text(document, '$.onsetPeriod.start')) AS onset_datetime,
    @text(document, '$.recordedDate') AS recorded_date,
    [
        resource_id, resource_type, resource_version_id, fhir_last_updated, clinical_status, verification_status,
        code_system, code, code_display, patient_id, patient_reference, encounter_id, encounter_reference,
        onset_datetime, recorded_date
    ] AS flat
FROM page_entries
WHERE resource = 'Condition' AND resource_id <> ''

-- name: landed_rows
SELECT resource, run_id, batch_time AS extraction_timestamp, raw_json,
    list_transform(unstripped, lambda part: @strip(part)) AS flat,
    flat[1] AS resource_id, flat[3] AS resource_version_id, flat[4] AS fhir_last_updated
FROM (
    SELECT resource, run_id, batch_time, raw_json, flat AS unstripped FROM landed_patient
    UNION ALL SELECT resource, run_id, batch_time, raw_json, flat AS unstripped FROM landed_encounter
    UNION ALL SELECT resource, run_id, batch_time, raw_json, flat AS unstripped FROM landed_observation
    UNION ALL SELECT resource, run_id, batch_time, raw_json, flat AS unstripped FROM landed_condition
)

-- name: landed_clean
SELECT *, @instant(fhir_last_updated) AS updated_at FROM landed_rows WHERE resource_id <> ''

-- name: no_versions
SELECT * FROM stored_versions LIMIT 0

-- name: bronze_batches
SELECT *, extraction_timestamp AS merged_at, '' AS run_id FROM all_clean

-- name: landed_batches
SELECT *, extraction_timestamp AS merged_at FROM landed_clean

-- name: landed_history
@history(landed_batches, no_versions, flat)

-- name: timed_encounters
SELECT *, resource_id AS encounter_id, @instant(period_start) AS started_at, @instant(period_end) AS ended_at
FROM current_encounter

-- name: code_dimension
SELECT row_number() OVER (ORDER BY code_system NULLS FIRST, code, code_display NULLS FIRST) AS condition_code_sk, *
FROM (SELECT code_system, code, code_display FROM current_condition WHERE code IS NOT NULL GROUP BY ALL)

-- name: patient_counts
SELECT resource_id AS patient_id, full_name, gender, birth_date, city, state,
    (SELECT count(*) FROM current_encounter f WHERE f.patient_id = p.resource_id) AS encounter_count,
    (SELECT count(*) FROM current_observation f WHERE f.patient_id = p.resource_id) AS observation_count,
    (SELECT count(*) FROM current_condition f WHERE f.patient_id = p.resource_id) AS condition_count
FROM current_patient p

-- name: quantities
SELECT *, resource_id AS observation_id, @number(value) AS value_num, @instant(effective_datetime) AS observed_at
FROM current_observation
WHERE value_type = 'Quantity'

-- name: log_records
SELECT * EXCLUDE (called, saved), @instant(called) AS api_call_timestamp, @instant(saved) AS saved_timestamp
FROM (
    SELECT line_no, line, @text(record, '$.resource') AS resource, @text(record, '$.run_id') AS run_id,
        coalesce(@integer(record, '$.raw_pages'), @integer(record, '$.pages')) AS pages,
        coalesce(@integer(record, '$.raw_entries'), @integer(record, '$.entries')) AS entries,
        @integer(record, '$.bronze.rows') AS bronze_rows,
        @integer(record, '$.silver_current.rows') AS current_rows,
        @integer(record, '$.silver_scd2.rows') AS history_rows,
        @strip(@text(record, '$.api_call_timestamp')) AS called,
        @strip(@text(record, '$.saved_timestamp')) AS saved
    FROM (SELECT *, @object(line) AS record FROM ingestion_log)
    WHERE record IS NOT NULL
)

-- name: answers
@answers(api_responses, 3)

-- name: requests
WITH RECURSIVE reached AS (
    SELECT slice_no, resource, load_order, 0 AS page_no,
        concat(
            rtrim(base_url, '/'), '/', resource, '?_count=', coalesce(page_size, 50),
            '&_lastUpdated=ge', DATE '2025-03-16' - coalesce(lookback_days, 3)
        ) AS api_url,
        [api_url] AS visited
    FROM resources, source_endpoints
    UNION ALL
    SELECT slice_no, resource, load_order, page_no + 1, next_url, list_append(visited, next_url)
    FROM reached JOIN answers USING (api_url)
    WHERE NOT list_contains(visited, next_url)
)
SELECT * EXCLUDE (visited) FROM reached LEFT JOIN answers USING (api_url)

-- name: landed_fetches
SELECT * EXCLUDE (urls, parameters), array_to_string(urls, ' ') AS first_urls,
    substr(list_filter(parameters, lambda p: split_part(p, '=', 1) = '_count')[1], 8) AS count_param,
    substr(list_filter(parameters, lambda p: split_part(p, '=', 1) = '_lastUpdated')[1], 14) AS since_param,
    json_object(
        'urls', urls, 'page_count', page_count,
        'params', json_merge_patch('{}', json_object('_count', count_param, '_lastUpdated', since_param))
    )::VARCHAR AS api_url_or_params
FROM (
    SELECT resource, run_id, slice_no, count(*) AS page_count, sum(entry_count)::BIGINT AS entry_count,
        list(api_url ORDER BY page_no)[:3] AS urls,
        string_split(regexp_extract(min(api_url) FILTER (page_no = 0), '\?([^#]*)', 1), '&') AS parameters
    FROM landed_pages
    GROUP BY ALL
)

-- name: survivors
WITH RECURSIVE
targets AS (
    SELECT resource_id, @strip(@last_piece(@text(link, '$.other.reference'))) AS successor
    FROM (
        SELECT resource_id,
            list_filter(json_extract(@object(raw_json), '$.link[*]'), lambda l: @text(l, '$.type') = 'replaced-by')[1]
                AS link
        FROM current_patient
    )
),
links AS MATERIALIZED (SELECT * FROM targets WHERE successor IN (SELECT resource_id FROM current_patient)),
walks AS (
    SELECT resource_id AS patient_id, [resource_id] AS path, false AS in_loop FROM current_patient
    UNION ALL
    SELECT patient_id, list_append(path, successor), list_contains(path, successor)
    FROM walks JOIN links ON resource_id = path[-1]
    WHERE NOT in_loop
)
SELECT patient_id, if(in_loop, NULL, path[-1]) AS survivor_id, if(in_loop, NULL, len(path) - 1)::INT AS hops, in_loop
FROM walks
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY len(path) DESC) = 1
