-- Objects of any kind under each required lake prefix.
WITH prefixes(table_name, prefix) AS (
  VALUES ('customers', 'raw_datas/customers/'), ('agents', 'raw_datas/agents/'),
         ('call_logs', 'raw_datas/callcenters/'), ('webforms', 'raw_datas/webforms/'),
         ('social_media', 'raw_datas/socialmedias/'))
SELECT p.table_name, p.prefix, CAST(count(k.object_key) AS BIGINT) AS objects, count(k.object_key) > 0 AS ready
FROM prefixes p LEFT JOIN lake_listing k ON starts_with(k.object_key, p.prefix)
GROUP BY p.table_name, p.prefix
