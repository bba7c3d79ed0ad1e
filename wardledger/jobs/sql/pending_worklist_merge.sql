-- uses: real_encounters, charged_lines
WITH lists AS (
    SELECT month_end, e.encounter_id, coalesce(sum(net), 0)::DECIMAL(28, 2) AS net
    FROM unnest([DATE '2025-11-30', DATE '2025-12-31']) ends(month_end)
    JOIN real_encounters e ON admitted_at::DATE <= month_end AND coalesce(approved_at::DATE > month_end, true)
    LEFT JOIN charged_lines l ON l.encounter_id = e.encounter_id AND dated AND performed_at::DATE <= month_end
    GROUP BY ALL
),
compared AS (
    SELECT encounter_id, max(net) FILTER (month(month_end) = 11) AS old_net,
        max(net) FILTER (month(month_end) = 12) AS new_net
    FROM lists GROUP BY encounter_id
)
SELECT
    encounter_id,
    CASE WHEN old_net IS NULL THEN 'insert' WHEN new_net IS NULL THEN 'delete'
        WHEN old_net = new_net THEN 'keep' ELSE 'update' END AS merge_action,
    old_net,
    new_net
FROM compared
