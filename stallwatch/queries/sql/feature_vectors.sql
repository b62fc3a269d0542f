WITH slots AS (
    SELECT line_no, list(slot ORDER BY slot) AS one_slots
    FROM categorical_values JOIN category_vocabulary USING (feature, value) GROUP BY line_no
)
SELECT line_no, split, (SELECT 11 + count(*) FROM category_vocabulary)::INT AS vector_size,
       [year_scaled, month_scaled, quarter_scaled, latitude_scaled, longitude_scaled, price_scaled,
        previous_price_scaled, price_change_scaled, price_pct_change_scaled, price_3_month_avg_scaled,
        price_6_month_avg_scaled] AS numeric_values,
       coalesce(one_slots, []) AS one_slots, next_month_price
FROM scaled_features JOIN etl_ml_ready USING (line_no) LEFT JOIN slots USING (line_no)
