SELECT commodity, market, line_no, date, year, month, quarter, admin1, admin2, latitude, longitude, category, unit,
       price
FROM etl_ml_ready WHERE commodity IS NOT NULL AND market IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY commodity, market ORDER BY date DESC, line_no DESC) = 1
