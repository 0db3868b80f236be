-- Each response with whether it is one JSON object, and its items.
SELECT * EXCLUDE (body, doc), coalesce(json_type(doc) = 'OBJECT', false) AS readable,
    if(readable, json_extract(doc, '$.Items[*]'), NULL) AS items,
    doc ->> 'TipoFc' AS detail_type, doc ->> 'Origen' AS detail_origin,
    (run_at AT TIME ZONE 'UTC')::DATE AS run_date
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM erp_responses)
