SELECT observation_id, patient_id, code, @text(document, '$.category[0].coding[0].code') AS category_code, value_num,
    @number(low) AS range_low, @number(high) AS range_high,
    CASE WHEN value_num IS NULL OR coalesce(range_low, range_high) IS NULL THEN NULL
        WHEN value_num < range_low THEN 'low' WHEN value_num > range_high THEN 'high' ELSE 'normal' END AS range_flag
FROM (
    SELECT *, @object(raw_json) AS document,
        @strip(@scalar(document, '$.referenceRange[0].low.value')) AS low,
        @strip(@scalar(document, '$.referenceRange[0].high.value')) AS high
    FROM quantities
)
