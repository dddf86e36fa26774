WITH heard AS (SELECT DISTINCT trim(store_id) AS store_id, loaded_at FROM txn_raw WHERE trim(store_id) <> ''),
gaps AS (
  SELECT store_id, loaded_at AS silent_since, lead(loaded_at) OVER (PARTITION BY store_id ORDER BY loaded_at) AS back_at FROM heard
),
clock AS (SELECT DISTINCT loaded_at AS raised_at FROM txn_raw)
SELECT store_id, silent_since, raised_at, back_at
FROM gaps ASOF JOIN clock ON gaps.silent_since + INTERVAL 72 HOUR < clock.raised_at
WHERE back_at IS NULL OR back_at > silent_since + INTERVAL 72 HOUR
