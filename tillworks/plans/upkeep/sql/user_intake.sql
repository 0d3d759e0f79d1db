-- with: highest_user_id
WITH valued AS (
    SELECT DISTINCT
        message_id,
        sent_at,
        nullif(id, 0) AS own_id,
        strip_accents(lower(email)) AS address,
        CASE
            WHEN name IS NULL OR email IS NULL OR country_code IS NULL OR created_at IS NULL
                THEN 'NULL_VALUE'
            WHEN length(name) > 150 OR length(email) > 255 OR length(country_code) > 2
                THEN 'TOO_LONG'
        END AS fault
    FROM incoming_users
),
identified AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR own_id IS NULL THEN fault
            WHEN own_id IN (SELECT id FROM shop_users) OR row_number() OVER same > 1 THEN 'ID_TAKEN'
        END AS fault
    )
    FROM valued
    WINDOW same AS (PARTITION BY fault, own_id ORDER BY sent_at, message_id)
),
decided AS (
    SELECT
        *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN address IN (SELECT strip_accents(lower(email)) FROM shop_users)
                OR row_number() OVER same > 1 THEN 'EMAIL_TAKEN'
            ELSE 'ADDED'
        END AS outcome
    FROM identified
    WINDOW same AS (PARTITION BY fault, address ORDER BY sent_at, message_id)
)
SELECT
    message_id,
    outcome,
    CASE WHEN outcome = 'ADDED'
        THEN coalesce(own_id, (FROM highest_user_id) + row_number() OVER same)
    END AS user_id
FROM decided
WINDOW same AS (PARTITION BY outcome, own_id ORDER BY sent_at, message_id)
