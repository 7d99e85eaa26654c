SELECT resource_id, @utc(extraction_timestamp) AS extraction_timestamp, @number(stripped) AS value_num,
    @text(document, '$.code.coding[0].system') AS code_system,
    @text(document, '$.code.coding[0].code') AS code,
    @display(document, '$.code') AS code_display,
    @text(document, '$.category[0].coding[0].code') AS category_code,
    @last_piece(@text(document, '$.subject.reference')) AS patient_id,
    @last_piece(@text(document, '$.encounter.reference')) AS encounter_id,
    @last_piece(@text(document, '$.device.reference')) AS device_id
FROM (SELECT *, @strip(value) AS stripped, @object(raw_json) AS document FROM bronze_observation)
