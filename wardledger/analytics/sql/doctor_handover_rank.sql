WITH RECURSIVE handovers AS (
    SELECT doctor_id AS sender, performer_id AS receiver, count(*) AS weight
    FROM service_lines JOIN charts USING (chart_id)
    WHERE quantity > 0 AND doctor_id <> 0 AND performer_id <> 0 AND doctor_id <> performer_id
    GROUP BY ALL
),
staff AS (
    SELECT staff_id, sum(sent)::BIGINT AS sent_count, sum(received)::BIGINT AS received_count, count(*) OVER () AS n
    FROM (
        SELECT sender AS staff_id, weight AS sent, 0 AS received FROM handovers
        UNION ALL SELECT receiver, 0, weight FROM handovers
    )
    GROUP BY staff_id
),
scores AS (
    SELECT staff.*, 0 AS iteration, 1 / n AS score FROM staff
    UNION ALL
    SELECT
        own.staff_id, own.sent_count, own.received_count, own.n, own.iteration + 1,
        0.15 / own.n + 0.85 * (coalesce(passed, 0) + sum(if(own.sent_count = 0, own.score, 0)) OVER () / own.n)
    FROM scores own
    LEFT JOIN (
        SELECT receiver, sum(score * weight / sent_count) AS passed
        FROM scores JOIN handovers ON sender = staff_id GROUP BY receiver
    ) ON receiver = own.staff_id
    WHERE own.iteration < 20
)
SELECT staff_id, sent_count, received_count, score FROM scores WHERE iteration = 20
