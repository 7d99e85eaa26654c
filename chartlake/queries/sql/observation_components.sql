SELECT observation_id, component_no, patient_id, @text(component, '$.code.coding[0].code') AS code,
    @display(component, '$.code') AS code_display, @value(component) AS value,
    @text(component, '$.valueQuantity.unit') AS value_unit, @value_type(component) AS value_type
FROM (
    SELECT resource_id AS observation_id, patient_id, unnest(components) AS component,
        unnest(range(len(components)))::INT AS component_no
    FROM (SELECT *, json_extract(@object(raw_json), '$.component[*]') AS components FROM current_observation)
)
