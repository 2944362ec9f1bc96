-- Rows an untracked load of every Parquet file under the call-log prefix appends.
SELECT call_id, customer_id, complaint_category, agent_id, call_start_time, call_end_time, resolution_status, call_logs_generation_date, load_timestamp, source_file FROM call_log_feed f
WHERE EXISTS (SELECT 1 FROM lake_listing k
              WHERE k.object_key = f.source_file
                AND starts_with(k.object_key, 'raw_datas/callcenters/')
                AND ends_with(lower(k.object_key), '.parquet'))
