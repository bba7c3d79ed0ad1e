SELECT
    encounter_id,
    bool_or(service_code IN (
        '10.0411.0584.2', '10.0549.0494', '10.0555.0494', '12.0319.1190', '12.0320.1190', '13.0115.0650',
        '15.0151.2036', '27.0187.2039', '27.0273.0473',
        'DV_0306', 'DV_0310', 'DV_0313', 'DV_0314', 'DV_0318', 'DV_0322', 'DV_0336'
    )) AS surgery,
    bool_or(subgroup_id = 100049) AS surgical_unit,
    bool_or(list_has_any([room_id, performing_room_id], [65, 110, 270, 271, 272])) AS digestive
FROM service_lines
WHERE encounter_id IS NOT NULL
GROUP BY encounter_id
