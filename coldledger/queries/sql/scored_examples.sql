-- The points that the risk model scores, without the risk itself.
SELECT device_id, corrected_ts, celsius AS temperature_c, celsius_after > 8 AS next_is_excursion
FROM device_points
WHERE celsius <= 8 AND time_after <= corrected_ts + INTERVAL 1 HOUR
  AND corrected_ts >= TIMESTAMP '2025-12-01'
