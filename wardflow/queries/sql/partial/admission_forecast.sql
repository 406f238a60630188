SELECT department, forecast_date,
    count(*) FILTER (admission_time::DATE = forecast_date) AS actual_admissions
FROM (SELECT *, DATE '2024-01-15' + unnest(range(14))::INT AS forecast_date FROM $stays)
GROUP BY ALL
HAVING min(admission_time) < '2024-01-15'
