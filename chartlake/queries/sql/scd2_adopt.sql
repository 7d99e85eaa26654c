WITH delivered AS (SELECT *, TIMESTAMP '2025-03-13' AS merged_at, '' AS run_id
    FROM all_clean WHERE resource = 'Encounter'),
adopted AS (
    SELECT 'Encounter' AS resource, resource_id, '' AS version_hash, @instant(fhir_last_updated) AS updated_at,
        NULL::TIMESTAMP AS extraction_timestamp, TIMESTAMP '2025-03-13' AS effective_from,
        NULL::TIMESTAMP AS effective_to, true AS is_current, [
            resource_id, resource_type, resource_version_id, fhir_last_updated, status, class_code, NULL, type_code,
            type_display, patient_id, NULL, period_start, period_end
        ] AS flat
    FROM encounter_snapshot
)
SELECT
    flat[1] AS resource_id, flat[2] AS resource_type, flat[3] AS resource_version_id,
    flat[4] AS fhir_last_updated, flat[5] AS status, flat[6] AS class_code, flat[7] AS type_system,
    flat[8] AS type_code, flat[9] AS type_display, flat[10] AS patient_id, flat[11] AS patient_reference,
    flat[12] AS period_start, flat[13] AS period_end,
    version_hash, effective_from, effective_to, is_current
FROM (@history(delivered, adopted, version_hash))
