-- with: highest_user_id
SELECT
    message_id,
    if(assigned, (FROM highest_user_id) + row_number() OVER sent, id) AS user_id,
    assigned
FROM (SELECT DISTINCT message_id, sent_at, id, coalesce(id, 0) = 0 AS assigned FROM incoming_users)
WINDOW sent AS (PARTITION BY assigned ORDER BY sent_at, message_id)
