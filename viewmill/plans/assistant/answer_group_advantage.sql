WITH rewarded AS (
    SELECT
        request_id,
        query_text,
        least(len(list_distinct(json_keys(CASE WHEN json_valid(answer) THEN answer ELSE '{}' END))) / 3, 1) AS reward
    FROM assistant_requests
    WHERE query_text IS NOT NULL
)
SELECT
    request_id,
    count(*) OVER peers AS group_size,
    reward,
    avg(reward) OVER peers AS group_mean,
    round(reward - avg(reward) OVER peers, 9) AS advantage
FROM rewarded
WINDOW peers AS (PARTITION BY query_text)
