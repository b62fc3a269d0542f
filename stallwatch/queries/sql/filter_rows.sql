-- Every filter with each model-ready row that passes it.
SELECT filter_id, r.*
FROM dashboard_filters f JOIN etl_ml_ready r
  ON r.year BETWEEN f.start_year AND f.end_year
 AND f.category IN ('All', r.category) AND f.commodity IN ('All', r.commodity) AND f.market IN ('All', r.market)
