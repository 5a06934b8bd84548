WITH items AS (
    SELECT id, created_date, trim(unnest(string_split(name, '&&')), ' ') AS item
    FROM chat_conversation
),
members AS (
    SELECT DISTINCT id, created_date, TRY_CAST(item AS BIGINT) AS user_id
    FROM items
    WHERE regexp_full_match(item, '[0-9]{1,18}')
)
SELECT
    m.user_id,
    count(DISTINCT m.id) AS chats,
    count(DISTINCT other.user_id) - 1 AS contacts,
    make_timestamp(max(epoch_us(m.created_date))) AS last_chat,
    (SELECT count(*) FROM job_application a WHERE a.user_id = m.user_id) AS applications
FROM members m
JOIN members other USING (id)
GROUP BY m.user_id
