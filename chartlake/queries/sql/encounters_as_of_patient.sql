SELECT e.encounter_id, e.patient_id, e.started_at, v.effective_from AS version_from, v.full_name, v.city, v.state
FROM timed_encounters e
LEFT JOIN stored_versions v ON v.resource_id = e.patient_id
    AND v.effective_from <= e.started_at AND coalesce(v.effective_to, 'infinity') > e.started_at
QUALIFY row_number() OVER (PARTITION BY e.encounter_id ORDER BY v.effective_from DESC, v.version_hash DESC) = 1
