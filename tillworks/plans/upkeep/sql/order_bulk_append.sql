-- with: complete_orders
WITH accepted AS (
    SELECT message_id, total_amount
    FROM complete_orders
    WHERE id NOT IN (SELECT id FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, message_id) = 1
),
batches AS (
    SELECT
        date_trunc('month', sent_at)::DATE AS batch_month,
        count(*) AS offered,
        count(total_amount) AS appended,
        coalesce(sum(total_amount), 0) AS appended_amount
    FROM (SELECT DISTINCT message_id, sent_at FROM incoming_orders)
    LEFT JOIN accepted USING (message_id)
    GROUP BY ALL
)
SELECT
    *,
    ((SELECT count(*) FROM shop_orders) + sum(appended) OVER (ORDER BY batch_month))::BIGINT
        AS rows_after
FROM batches
