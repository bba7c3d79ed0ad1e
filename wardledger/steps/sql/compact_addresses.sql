-- uses: encounter_profile
SELECT encounter_id, address FROM encounter_profile
