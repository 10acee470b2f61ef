-- Partitions with five or more files under 32 MiB, and the 128 MiB files they would become.
WITH g AS (
  SELECT table_name, partition_date,
         count(*) FILTER (WHERE file_size_bytes < 33554432)::BIGINT AS small_files,
         coalesce(sum(file_size_bytes) FILTER (WHERE file_size_bytes < 33554432), 0)::BIGINT AS small_bytes,
         coalesce(sum(record_count) FILTER (WHERE file_size_bytes < 33554432), 0)::BIGINT AS small_records,
         count(*)::BIGINT AS all_files,
         count(DISTINCT snapshot_id) FILTER (WHERE file_size_bytes < 33554432)::BIGINT AS snapshot_ids
  FROM data_files GROUP BY table_name, partition_date)
SELECT table_name, partition_date, small_files, small_bytes,
       greatest(1, ceil(small_bytes / 134217728))::BIGINT AS files_after,
       (small_files - greatest(1, ceil(small_bytes / 134217728)))::BIGINT AS files_saved, snapshot_ids
FROM g WHERE small_files >= 5
