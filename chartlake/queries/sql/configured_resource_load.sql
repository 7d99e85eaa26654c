WITH entries AS (
    SELECT unnest(json_extract(body, '$.entry[*]')) AS entry
    FROM (
        SELECT * FROM requests WHERE resource = 'Observation'
        QUALIFY bool_and(attempt IS NOT NULL) OVER (PARTITION BY slice_no)
    ) loaded
    JOIN api_responses ON request_url = api_url AND api_responses.attempt = loaded.attempt
    WHERE format = 'json'
), documents AS (
    SELECT json(if(len(json_keys(entry, '$.resource')) > 0, json_extract(entry, '$.resource'), entry))::VARCHAR
        AS raw_json
    FROM entries
), flat_rows AS (
    SELECT @strip(COLUMNS('_(id|updated|value|reference)$')), raw_json
    FROM (
        SELECT @scalar(raw_json, '$.id') AS resource_id, @scalar(raw_json, '$.meta.versionId') AS resource_version_id,
            @text(raw_json, '$.meta.lastUpdated') AS fhir_last_updated,
            @text(raw_json, '$.identifier[0].value') AS identifier_value,
            @text(raw_json, '$.subject.reference') AS patient_reference,
            @text(raw_json, '$.device.reference') AS device_reference, raw_json
        FROM documents
    )
)
SELECT resource_id, 'Measurement' AS resource_type, resource_version_id, fhir_last_updated, identifier_value,
    patient_reference, device_reference, count(*) OVER (PARTITION BY resource_id) AS bronze_copies
FROM (SELECT *, @instant(fhir_last_updated) AS updated_at, 0 AS extraction_timestamp FROM flat_rows)
WHERE resource_id <> ''
QUALIFY @is_newest(resource_id)
