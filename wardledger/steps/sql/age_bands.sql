SELECT encounter_id, if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INTEGER AS age_band
FROM (SELECT encounter_id, year(admitted_at) - birth_year AS age FROM encounters)
