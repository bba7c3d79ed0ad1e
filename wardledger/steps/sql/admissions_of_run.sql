SELECT encounter_id, admitted_at FROM encounters WHERE admitted_at::DATE BETWEEN '2025-12-01' AND '2025-12-20'
