-- with: walked_pages
SELECT
    fetch_id,
    responses,
    count(page_id) AS pages_walked,
    coalesce(sum(record_count), 0)::BIGINT AS records_fetched,
    arg_max(total, page_skip) AS last_total,
    coalesce(bool_or(completes), false) AS complete
FROM (SELECT fetch_id, count(*) AS responses FROM feed_pages GROUP BY fetch_id)
LEFT JOIN walked_pages USING (fetch_id)
GROUP BY fetch_id, responses
