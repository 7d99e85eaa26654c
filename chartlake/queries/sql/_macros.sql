-- Text that statements call as @name(a, b), with the arguments in place of $1, $2 and so on.

-- name: strip
-- Text without Unicode white space and U+001C to U+001F at either end.
regexp_replace($1, '^[\t-\r\x{1c}-\x{20}\x{85}\pZ]+|[\t-\r\x{1c}-\x{20}\x{85}\pZ]+$', '', 'g')

-- name: instant
-- The UTC timestamp of a stripped time text.
CASE WHEN regexp_full_match($1, '\d{4}(-\d\d(-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?)?')
THEN TRY_CAST(left($1 || substr('0001-01-01T00:00:00', length($1) + 1), 19)
    || regexp_extract($1, '\.\d{1,6}') AS TIMESTAMP)
    - to_minutes(CASE WHEN regexp_matches($1, 'T.*[+-]')
        THEN (substr($1, -6, 1) || '1')::INT * (substr($1, -5, 2)::INT * 60 + right($1, 2)::INT) ELSE 0 END)
END

-- name: number
-- The finite number that a stripped text spells.
CASE WHEN regexp_full_match($1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST($1 AS DOUBLE))
THEN TRY_CAST($1 AS DOUBLE) END

-- name: version
-- The number of a version id.
CASE WHEN regexp_full_match($1, '\d{1,18}') THEN TRY_CAST($1 AS BIGINT) END

-- name: utc
-- A stored timestamp as UTC without a zone.
make_timestamp(epoch_us($1))

-- name: object
-- The text if it is a well-formed JSON object.
CASE WHEN json_valid($1) AND regexp_matches($1, '^\s*\{') THEN $1 END

-- name: text
-- The JSON string at a path.
CASE WHEN json_type($1, $2) = 'VARCHAR' THEN json_extract_string($1, $2) END

-- name: scalar
-- The JSON string or number at a path, as text.
CASE WHEN json_type($1, $2) NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN json_extract_string($1, $2) END

-- name: integer
-- The JSON integer at a path.
CASE WHEN json_type($1, $2) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract($1, $2) AS BIGINT) END

-- name: display
-- The display of the concept at a path.
coalesce(nullif(@text($1, $2 || '.coding[0].display'), ''), @text($1, $2 || '.text'))

-- name: last_piece
-- What follows the last slash.
nullif(string_split($1, '/')[-1], '')

-- name: next_url
-- The URL of a bundle's first next link.
nullif(list_transform(
    list_filter(json_extract($1, '$.link[*]'), lambda link: @text(link, '$.relation') = 'next'),
    lambda link: @text(link, '$.url')
)[1], '')

-- name: value_type
-- The first kind of value that a measurement has.
list_filter(
    ['Quantity', 'String', 'CodeableConcept', 'Boolean', 'Integer'],
    lambda kind: list_contains(json_keys($1), 'value' || kind)
)[1]

-- name: value
-- A measurement's value as text.
CASE @value_type($1)
    WHEN 'Quantity' THEN @scalar($1, '$.valueQuantity.value')
    WHEN 'String' THEN @text($1, '$.valueString')
    WHEN 'CodeableConcept' THEN coalesce(
        nullif(@display($1, '$.valueCodeableConcept'), ''), @text($1, '$.valueCodeableConcept.coding[0].code')
    )
    WHEN 'Boolean' THEN MAP {'true': 'True', 'false': 'False',
        'null': 'None'}[json_extract($1, '$.valueBoolean')::VARCHAR]
    WHEN 'Integer' THEN CASE WHEN json_type($1, '$.valueInteger') = 'NULL' THEN 'None'
        WHEN json_type($1, '$.valueInteger') LIKE '%BIGINT' THEN @scalar($1, '$.valueInteger') END
END

-- name: joined_hash
-- The hash of a list of flat values.
sha256(array_to_string(list_transform($1, lambda part: coalesce(part, '')), '||'))

-- name: is_newest
-- Whether a clean row is the newest of its group.
row_number() OVER (
    PARTITION BY $1
    ORDER BY updated_at DESC NULLS LAST, extraction_timestamp DESC, @version(resource_version_id) DESC NULLS LAST,
        raw_json DESC
) = 1

-- name: older
-- Whether one instant is lower than another, null lowest.
coalesce($1, '-infinity'::TIMESTAMP) < coalesce($2, '-infinity'::TIMESTAMP)

-- name: merges
-- Merges the batches of $1 one after the other into the versions of $2, comparing the column $3.
-- Gives the list of each record's versions after each step, and the incoming row's verdict.
WITH RECURSIVE
steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY resource, resource_id ORDER BY merged_at, run_id) AS step
    FROM (
        SELECT resource, resource_id, merged_at, run_id, {
            flat: flat, version_hash: @joined_hash(flat), updated_at: updated_at,
            extraction_timestamp: extraction_timestamp, run_id: run_id,
            effective_from: merged_at, effective_to: NULL::TIMESTAMP, is_current: true
        } AS incoming
        FROM $1
        QUALIFY @is_newest((resource, resource_id, merged_at, run_id))
    )
),
states AS (
    SELECT resource, resource_id, 0::BIGINT AS step, NULL::TIMESTAMP AS merged_at, NULL::VARCHAR AS verdict,
        coalesce(versions, []) AS versions
    FROM (SELECT DISTINCT resource, resource_id FROM steps)
    FULL JOIN (
        SELECT resource, resource_id, list({
            flat: flat, version_hash: version_hash, updated_at: updated_at,
            extraction_timestamp: extraction_timestamp, run_id: NULL::VARCHAR,
            effective_from: effective_from, effective_to: effective_to, is_current: is_current
        }) AS versions
        FROM $2
        GROUP BY ALL
    ) USING (resource, resource_id)
    UNION ALL
    SELECT resource, resource_id, step, merged_at,
        CASE WHEN len(versions) = 0 THEN 'new' WHEN stale THEN 'stale' WHEN held THEN 'unchanged' ELSE 'changed' END,
        if(stale, versions, list_concat(
            list_transform(versions, lambda v: if(
                v.is_current AND v.$3 IS DISTINCT FROM incoming.$3,
                struct_update(v, effective_to := merged_at, is_current := false),
                v
            )),
            if(held, [], [incoming])
        ))
    FROM (
        SELECT steps.*, versions,
            len(list_filter(versions, lambda v: v.is_current AND @older(incoming.updated_at, v.updated_at))) > 0
                AS stale,
            len(list_filter(versions, lambda v: v.is_current AND v.$3 IS NOT DISTINCT FROM incoming.$3)) > 0 AS held
        FROM states JOIN steps USING (resource, resource_id)
        WHERE steps.step = states.step + 1
    )
)
SELECT *, step = max(step) OVER (PARTITION BY resource, resource_id) AS is_last FROM states

-- name: history
-- The versions that remain after all merges.
SELECT resource, resource_id, unnest(versions, max_depth := 2) FROM (@merges($1, $2, $3)) WHERE is_last

-- name: answers
-- The first good answer to each URL in the table $1, within $2 attempts.
SELECT request_url AS api_url, attempt, format, coalesce(json_array_length(bundle, '$.entry'), 0)::INT AS entry_count,
    len(list_filter(json_extract(bundle, '$.entry[*]'), lambda entry: if(
        len(json_keys(entry, '$.resource')) > 0, @scalar(entry, '$.resource.id'), @scalar(entry, '$.id')
    ) <> '')) AS kept,
    @next_url(bundle) AS next_url
FROM (
    SELECT *, if(content_type ILIKE '%xml%', 'xml', 'json') AS format,
        if(format = 'json', @object(body), NULL) AS bundle
    FROM $1
    WHERE attempt BETWEEN 1 AND $2 AND http_status < 400
)
WHERE format = 'xml' OR bundle IS NOT NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY request_url)
