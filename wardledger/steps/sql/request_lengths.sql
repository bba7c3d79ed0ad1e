SELECT treatment_id, length(exam_request)::INTEGER AS characters FROM treatments
