SELECT filter_id, (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, commodity))::INT AS rank,
       commodity, count(*) AS records
FROM filter_rows WHERE commodity IS NOT NULL GROUP BY filter_id, commodity QUALIFY rank <= 10
