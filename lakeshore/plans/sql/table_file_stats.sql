-- Per lakehouse table: files, records, bytes, empty files, partitions, mean size, latest write, snapshots.
SELECT table_name, count(*)::BIGINT AS files, sum(record_count)::BIGINT AS records, sum(file_size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE record_count = 0)::BIGINT AS empty_files, count(DISTINCT partition_date)::BIGINT AS partitions,
       sum(file_size_bytes) / count(*) AS avg_file_bytes, max(written_at) AS latest_write,
       count(DISTINCT snapshot_id)::BIGINT AS snapshots
FROM data_files GROUP BY table_name
