-- One row for each categorical feature of each model-ready row, with null spelled out.
SELECT line_no, date, split, unnest(range(6)) AS place,
       unnest(['admin1', 'admin2', 'market', 'category', 'commodity', 'unit']) AS feature,
       coalesce(unnest([admin1, admin2, market, category, commodity, unit]), 'nan') AS value
FROM etl_ml_ready JOIN time_split USING (line_no, date)
