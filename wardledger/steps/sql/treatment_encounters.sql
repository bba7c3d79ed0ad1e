-- uses: diagnosis_labels, referrers
SELECT encounter_id, referrer_group, d.main_diagnosis
FROM diagnosis_labels d JOIN encounters USING (encounter_id) JOIN referrers USING (referrer_id)
WHERE NOT contains(lower(referrer_group), 'khám sức khỏe')
    AND lower(d.main_diagnosis) <> 'z00.0-khám sức khỏe tổng quát'
