-- uses: call_periods, call_details, encounter_profile
SELECT DISTINCT
    period,
    true AS booked,
    d.visit_day,
    p.discharge_day,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = a.room_id) AS room,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = c.assistant_id) AS exam_doctor,
    d.treatment_assistant, d.encounter_id, d.patient_code, d.referrer_name, d.referrer_group,
    d.patient_name, d.gender, d.birth_year, d.phone,
    concat(d.ward, '-', d.district, '-', d.province) AS address,
    d.other_diagnosis, d.main_diagnosis,
    NULL::VARCHAR AS segment_code, NULL::VARCHAR AS segment_name,
    strftime(a.due_at, '%Y-%m-%d') AS appointment_day,
    c.advice, a.booker_id, d.booker_name, c.lab_summary, d.prescription, d.visit_reason, d.result_link
FROM appointments a
JOIN call_periods ON a.created_at::DATE BETWEEN first_day AND last_day
JOIN call_details d USING (encounter_id)
JOIN encounter_profile p USING (encounter_id)
LEFT JOIN charts c USING (chart_id)
UNION ALL
SELECT
    period,
    false AS booked,
    d.visit_day,
    nullif(d.discharged_at::DATE, DATE '0001-01-01') AS discharge_day,
    (SELECT entry_name FROM lookups WHERE kind = 'room' AND entry_id = d.exam_room_id) AS room,
    (SELECT entry_name FROM lookups WHERE kind = 'staff' AND entry_id = c.assistant_id) AS exam_doctor,
    d.treatment_assistant, d.encounter_id, d.patient_code, d.referrer_name, d.referrer_group,
    d.patient_name, d.gender, d.birth_year, d.phone,
    concat_ws(', ', d.ward, d.district, d.province) AS address,
    d.other_diagnosis, d.main_diagnosis,
    NULL::VARCHAR AS segment_code, NULL::VARCHAR AS segment_name,
    d.first_appointment_day AS appointment_day,
    c.advice, d.first_booker_id AS booker_id, d.booker_name, c.lab_summary, d.prescription, d.visit_reason,
        d.result_link
FROM call_details d
JOIN call_periods ON d.admitted_at::DATE BETWEEN first_day AND last_day
LEFT JOIN charts c ON c.chart_id = d.exam_chart_id
WHERE c.status IS DISTINCT FROM 0
    AND NOT EXISTS (
        FROM appointments a WHERE a.encounter_id = d.encounter_id AND a.created_at::DATE BETWEEN first_day AND last_day
    )
