WITH standardised AS (
    SELECT line_no, split, column_name, (value - mean) / scale AS value
    FROM numeric_values JOIN scaler_statistics USING (column_name) JOIN time_split USING (line_no)
)
SELECT * FROM standardised
PIVOT (first(value) AS scaled FOR column_name IN (
    'year', 'month', 'quarter', 'latitude', 'longitude', 'price', 'previous_price', 'price_change',
    'price_pct_change', 'price_3_month_avg', 'price_6_month_avg', 'next_month_price'))
