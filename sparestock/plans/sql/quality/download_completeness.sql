-- Each paged download against the list of pages that it should have.
-- uses: parsed_responses
SELECT feed, account, run_at, request AS request_id, count(*) AS responses,
    count(*) FILTER (NOT readable) AS unreadable,
    len(generate_series(first_page, max(page)))
        - count(*) FILTER (counts AND page >= first_page) AS missing_pages,
    coalesce(sum(len(items)) FILTER (counts), 0)::BIGINT AS entries,
    missing_pages = 0
        AND NOT bool_or(counts AND page = last_page AND coalesce(len(items), 0) >= 50) AS complete
FROM (
    SELECT *, coalesce(request_id, '') AS request, (feed = 'voucher_page')::INT AS first_page,
        max(page) OVER (PARTITION BY feed, account, run_at, request) AS last_page,
        readable AND response_id = min(response_id) OVER (
            PARTITION BY feed, account, run_at, request, page, readable) AS counts
    FROM parsed_responses
    WHERE feed IN ('voucher_page', 'stock_page') AND page IS NOT NULL)
GROUP BY feed, account, run_at, request, first_page
