SELECT encounter_id, concat(ward_name, '-', district_name, '-', province_name) AS address FROM encounters
