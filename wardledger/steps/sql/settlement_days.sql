-- uses: encounter_profile
SELECT encounter_id, discharge_day AS settlement_day FROM encounter_profile
