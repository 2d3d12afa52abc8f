WITH latest AS (
    SELECT zone_id, forecast_date, arg_max(struct_pack(t := temperature), id).t AS temperature
    FROM forecasts
    WHERE zone_id IN (SELECT id FROM zones) AND forecast_date IS NOT NULL
    GROUP BY zone_id, forecast_date
),
days AS (SELECT * FROM latest WHERE temperature IS NOT NULL),
compared AS (
    SELECT d.zone_id, d.forecast_date, d.temperature, max(e.temperature) AS high, min(e.temperature) AS low,
           max(struct_pack(t := e.temperature, d := e.forecast_date)).d AS high_day,
           max(struct_pack(t := -e.temperature, d := e.forecast_date)).d AS low_day
    FROM days d JOIN days e ON e.zone_id = d.zone_id AND e.forecast_date < d.forecast_date
    GROUP BY d.zone_id, d.forecast_date, d.temperature
)
SELECT zone_id, forecast_date, 'warmest' AS record, temperature, high AS previous, high_day AS previous_date
FROM compared WHERE temperature > high
UNION ALL
SELECT zone_id, forecast_date, 'coldest', temperature, low, low_day
FROM compared WHERE temperature < low
