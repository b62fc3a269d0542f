SELECT filter_id, count(line_no) AS records, format('{:,}', count(line_no)) AS records_label,
       count(DISTINCT r.market) AS markets, count(DISTINCT r.commodity) AS commodities, 'UGX' AS currency,
       coalesce(min(date) || ' to ' || max(date), 'No data available for selected filters') AS date_range
FROM dashboard_filters LEFT JOIN filter_rows r USING (filter_id) GROUP BY filter_id
