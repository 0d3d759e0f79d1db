WITH RECURSIVE accounts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY message_id NULLS LAST, user_id) AS account, *
    FROM (
        SELECT DISTINCT message_id, NULL::BIGINT AS user_id, id, email FROM incoming_users
        UNION ALL
        SELECT NULL, id, id, email FROM shop_users
    )
),
claims AS (
    SELECT account, 'id ' || id AS claim FROM accounts WHERE id <> 0
    UNION ALL
    SELECT account, 'email ' || strip_accents(lower(email)) FROM accounts WHERE email <> ''
),
stars AS (SELECT account, min(account) OVER (PARTITION BY claim) AS other FROM claims),
links AS MATERIALIZED (SELECT account, other FROM stars UNION SELECT other, account FROM stars),
reached (account, origin) AS (
    SELECT account, account FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links USING (account) WHERE origin < other
)
SELECT
    message_id,
    min(message_id) OVER cluster AS cluster_id,
    count(message_id) OVER cluster AS messages,
    count(user_id) OVER cluster AS stored_users,
    min(user_id) OVER cluster AS first_user_id
FROM accounts
JOIN (SELECT account, min(origin) AS origin FROM reached GROUP BY account) USING (account)
WINDOW cluster AS (PARTITION BY origin)
QUALIFY message_id IS NOT NULL
