WITH winners AS (
  FROM practice_moves
  WHERE effective_on IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY practice_code, effective_on
                             ORDER BY recorded_at DESC, change_id DESC) = 1
), starts AS (
  FROM winners
  WINDOW timeline AS (PARTITION BY practice_code ORDER BY effective_on)
  QUALIFY row_number() OVER timeline = 1
       OR pcn_code IS DISTINCT FROM lag(pcn_code) OVER timeline
       OR icb_code IS DISTINCT FROM lag(icb_code) OVER timeline
)
SELECT practice_code, effective_on AS valid_from,
       lead(effective_on) OVER (PARTITION BY practice_code ORDER BY effective_on) AS valid_to,
       pcn_code, icb_code
FROM starts
