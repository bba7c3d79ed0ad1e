-- uses: followup_booked, followup_unbooked
FROM followup_booked UNION ALL FROM followup_unbooked
