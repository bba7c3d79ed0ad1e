-- uses: patient_followup, followup_contacts, referrers
SELECT
    date_trunc('month', admitted_at)::DATE AS month_start,
    CASE
        WHEN year(admitted_at) IS DISTINCT FROM 2025 THEN 'outside_period'
        WHEN encounter_id IN (SELECT encounter_id FROM patient_followup) THEN 'callable'
        WHEN encounter_id IN (SELECT encounter_id FROM followup_contacts) THEN 'excluded_chart'
        WHEN coalesce(trim(phone, ' '), '') = '' THEN 'no_phone'
        WHEN contains(lower(referrer_group), 'khám sức khỏe') THEN 'health_check'
        WHEN lower(main_icd10 || '-' || main_diagnosis) = 'z00.0-khám sức khỏe tổng quát' THEN 'health_check'
        WHEN referrer_group IS NULL THEN 'no_referrer_group'
        ELSE 'no_diagnosis'
    END AS fate,
    count(*) AS encounter_count,
    count(DISTINCT patient_id) AS patient_count
FROM encounters LEFT JOIN referrers USING (referrer_id)
GROUP BY ALL
