-- uses: line_evidence
SELECT
    encounter_id, surgery IS TRUE AS has_surgery, surgical_unit IS TRUE AS has_surgical_unit,
    digestive IS TRUE AS has_digestive
FROM encounters LEFT JOIN line_evidence USING (encounter_id)
