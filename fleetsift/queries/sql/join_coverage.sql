SELECT CASE main_records WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS main_class,
       CASE lookup_records WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS lookup_class,
       count(*) AS key_count, sum(k.main_records)::BIGINT AS main_records,
       sum(k.lookup_records)::BIGINT AS lookup_records, sum(k.main_records * k.lookup_records)::BIGINT AS pairs
FROM key_counts k GROUP BY main_class, lookup_class
