-- One row per item of a readable response.
-- uses: parsed_responses
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position
FROM parsed_responses
