-- Per table and partition: files under 32 MiB, their bytes and records, and their share of files.
WITH g AS (
  SELECT table_name, partition_date,
         count(*) FILTER (WHERE file_size_bytes < 33554432)::BIGINT AS small_files,
         coalesce(sum(file_size_bytes) FILTER (WHERE file_size_bytes < 33554432), 0)::BIGINT AS small_bytes,
         coalesce(sum(record_count) FILTER (WHERE file_size_bytes < 33554432), 0)::BIGINT AS small_records,
         count(*)::BIGINT AS all_files,
         count(DISTINCT snapshot_id) FILTER (WHERE file_size_bytes < 33554432)::BIGINT AS snapshot_ids
  FROM data_files GROUP BY table_name, partition_date)
SELECT table_name, partition_date, small_files, small_bytes, small_records, all_files, small_files / all_files AS small_share
FROM g WHERE small_files > 0
