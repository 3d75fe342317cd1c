WITH kept AS (
  SELECT *, stays_in_weekend_nights + stays_in_week_nights AS stay_duration
  FROM hotel_bookings
  WHERE hotel = 'City Hotel' AND adults > 0
    AND COLUMNS(* EXCLUDE (agent, company)) IS NOT NULL
)
SELECT booking_id,
  CASE WHEN stays_in_weekend_nights > 0 AND stays_in_week_nights > 0 THEN 'Mixed'
       WHEN stays_in_week_nights > 0 THEN 'Weekdays' ELSE 'Weekend' END AS stay_nights,
  CASE WHEN assigned_room_type <> reserved_room_type THEN 'Yes' ELSE 'No' END AS room_upgrade,
  coalesce(nullif(concat_ws('/',
    CASE WHEN adults > 0 THEN 'Adults' END,
    CASE WHEN children > 0 THEN 'Children' END,
    CASE WHEN babies > 0 THEN 'Babies' END), ''), 'Unknown') AS occupants,
  CASE WHEN lead_time <= 7 THEN 'Very Short' WHEN lead_time <= 30 THEN 'Short'
       WHEN lead_time <= 90 THEN 'Medium' WHEN lead_time <= 180 THEN 'Long' ELSE 'Very Long' END AS lead_time_bin,
  CASE WHEN previous_cancellations <= 0 THEN 'Not Cancelled' WHEN previous_cancellations <= 1 THEN 'One Cancelled'
       ELSE 'Multiple Cancelled' END AS previous_cancellations_bin,
  CASE WHEN booking_changes <= 0 THEN 'No Changes' WHEN booking_changes <= 1 THEN 'One Change'
       ELSE 'Multiple Changes' END AS booking_changes_bin,
  CASE WHEN days_in_waiting_list <= 0 THEN 'Instant' WHEN days_in_waiting_list <= 7 THEN 'Short Wait'
       WHEN days_in_waiting_list <= 30 THEN 'Medium Wait' ELSE 'Long Wait' END AS waiting_bin,
  CASE WHEN adr <= 50 THEN 'Low' WHEN adr <= 150 THEN 'Medium' ELSE 'High' END AS adr_bin,
  CASE WHEN total_of_special_requests <= 0 THEN 'No Request' WHEN total_of_special_requests <= 2 THEN 'Some Requests'
       ELSE 'Many Requests' END AS special_requests_bin,
  CASE WHEN stay_duration <= 2 THEN 'Short Stay' WHEN stay_duration <= 5 THEN 'Medium Stay'
       ELSE 'Long Stay' END AS stay_duration_bin
FROM kept
